"""Historical analysis of archived reports. Input rows are parsed report lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
)

from closebell import schemas
from closebell.operators.frames import keep_first_per_key
from closebell.operators.reports import HEALTH_STATUSES
from closebell.operators.series import with_run_numbers


def stale_episodes(health_lines: DataFrame) -> DataFrame:
    """Return each ticker's runs of consecutive ``stale`` reports, with the report that ended each run, if any."""
    lines = _deduplicate_reports(
        health_lines.filter(col("status").isin(*HEALTH_STATUSES))
    )
    next_report = lead(struct("run_date", "status")).over(
        Window.partitionBy("ticker").orderBy("run_date")
    )
    runs = with_run_numbers(
        lines.withColumn("following", next_report), "status", order="run_date"
    )
    ending_report = max_by("following", "run_date")
    stale_runs = runs.filter(col("status") == "stale").groupBy("ticker", "run_no")
    return stale_runs.agg(
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
        count("*").alias("reports"),
        ending_report["run_date"].alias("ended_on"),
        ending_report["status"].alias("next_status"),
    ).drop("run_no")


def signal_changes(signal_lines: DataFrame) -> DataFrame:
    """Return the flags that changed since the ticker's previous report. Flags default to false before the first."""
    report_window = Window.partitionBy("ticker").orderBy("run_date")
    flags = [
        struct(
            lit(flag).alias("signal_name"),
            col(flag).alias("turned_on"),
            lag(flag, default=False).over(report_window).alias("was_on"),
        )
        for flag in schemas.SIGNAL_FLAGS
    ]
    with_previous = _deduplicate_reports(signal_lines).withColumns(
        {"flags": array(*flags), "previous_run": lag("run_date").over(report_window)}
    )
    per_flag = with_previous.select(
        "ticker", "run_date", inline("flags"), "previous_run"
    )
    return per_flag.filter(col("turned_on") != col("was_on")).drop("was_on")


def _deduplicate_reports(lines: DataFrame) -> DataFrame:
    return keep_first_per_key(lines, ["ticker", "run_date"], ["line_id"])
