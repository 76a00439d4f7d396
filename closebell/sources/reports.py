"""Publish dated CSV reports and read the archive back as typed rows."""

import datetime as dt
import re
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    initcap,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    size,
    split,
)
from pyspark.sql.types import StructField, StructType

from closebell import schemas
from closebell.functions.text import parse_date, parse_double, parse_whole_part
from closebell.operators.frames import create_empty_df, with_column_evaluated_once
from closebell.sources.files import (
    Folder,
    commit_pending_replacements,
    replace_partitions,
)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
FILE_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
DATED_LINES_SCHEMA = schemas.struct(
    line_id=schemas.LONG, run_date=schemas.DATE, line=schemas.STRING
)
# Size of the id range that ``monotonically_increasing_id`` reserves for each task.
ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class ReportKind:
    """A report type's folder in the lake, single-file suffix and schema."""

    folder: str
    suffix: str
    schema: StructType

    def run_date_of_path(self) -> Column:
        """Extract the run date from ``path``; null unless it exactly matches ``<folder>/<date><suffix>``."""
        pattern = (
            rf"\A{re.escape(self.folder)}/{FILE_DATE_PATTERN}{re.escape(self.suffix)}\z"
        )
        return parse_date(regexp_extract("path", pattern, 1))


SIGNALS = ReportKind("meta/reports", "_signals.csv", schemas.SIGNALS_REPORT)
HEALTH = ReportKind("meta/runs", "_health.csv", schemas.HEALTH_REPORT)
INGEST = ReportKind("meta/ingests", "_ingest.csv", schemas.INGEST_REPORT)


@dataclass(frozen=True)
class LatestReport:
    """The latest report in an archive. For an empty archive, ``run_date`` is None and ``rows`` is empty."""

    report_count: int
    run_date: dt.date | None
    rows: DataFrame


def extract_dated_lines(report_lines: DataFrame, kind: ReportKind) -> DataFrame:
    """Filter (``line_id``, ``path``, ``line``) rows to valid report paths and extract their run date."""
    in_folder = report_lines.filter(col("path").startswith(kind.folder))
    dated = with_column_evaluated_once(in_folder, "run_date", kind.run_date_of_path())
    return dated.filter(col("run_date").isNotNull()).select(*DATED_LINES_SCHEMA.names)


def parse_report_lines(lines: DataFrame, kind: ReportKind) -> DataFrame:
    """Parse dated, unquoted CSV lines into typed rows. Drop lines with the wrong field count; keep headers."""
    split_lines = with_column_evaluated_once(lines, "fields", split("line", ","))
    return _cast_records(split_lines.filter(size("fields") == len(kind.schema)), kind)


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop each file's header row from parsed report lines."""
    return df.filter(col("ticker") != "ticker")


def parse_latest_report(report_lines: DataFrame, kind: ReportKind) -> LatestReport:
    """Return the latest report in a table of archived lines, parsing only that report's lines."""
    run_dates = (
        report_lines.select("path")
        .distinct()
        .withColumn("run_date", kind.run_date_of_path())
    )
    report_count, latest_date = run_dates.agg(
        count("run_date"), F.max("run_date")
    ).first()
    lines = extract_dated_lines(
        report_lines.filter(col("path") == f"{kind.folder}/{latest_date}{kind.suffix}"),
        kind,
    )
    return LatestReport(
        report_count, latest_date, drop_header_rows(parse_report_lines(lines, kind))
    )


@dataclass(frozen=True)
class ReportArchive:
    """The archive of one report type in a lake.

    Reports are written as ``run_date=<date>`` partitions; reading the files in name order preserves row order.
    Single files named ``<date><suffix>`` are also read, unless a partition exists for that date.
    """

    spark: SparkSession
    path: str
    kind: ReportKind

    def publish(self, report: DataFrame, run_dates: Sequence[dt.date]) -> None:
        """Overwrite only the partitions for ``run_dates``. A date with no rows gets a header-only file.

        ``report`` must be range-partitioned by ``run_date`` and ``row_no``, as returned by
        ``ranking.with_row_number``, so the write needs no shuffle.
        """
        columns = [_format_field(field) for field in self.kind.schema.fields]

        def write_partitions(output_path: str) -> None:
            sorted_df = report.sortWithinPartitions("run_date", "row_no").select(
                "run_date", *columns
            )
            sorted_df.write.options(**CSV_OPTIONS).partitionBy("run_date").csv(
                output_path
            )
            output_folder = Folder(self.spark, output_path)
            for name in {f"run_date={day}" for day in run_dates}.difference(
                output_folder.names()
            ):
                output_folder.write_text(
                    f"{name}/part-00000.csv", ",".join(self.kind.schema.names) + "\n"
                )

        replace_partitions(Folder(self.spark, self.path), write_partitions)

    def recover(self) -> None:
        """Commit the partition replacements left pending by an interrupted publish."""
        commit_pending_replacements(Folder(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read all reports as typed rows, with ``run_date`` and a ``line_id`` that orders rows within a report."""
        return self._read(list(self._names_by_date().values()))

    def latest(self) -> LatestReport:
        """Return the latest report. It is selected by file or partition name, so header-only reports count."""
        names = self._names_by_date()
        latest_date = max(names, default=None)
        return LatestReport(
            len(names), latest_date, self._read([names[latest_date]] if names else [])
        )

    def _names_by_date(self) -> dict[dt.date, str]:
        pattern = re.compile(
            f"{FILE_DATE_PATTERN}{re.escape(self.kind.suffix)}|run_date={FILE_DATE_PATTERN}"
        )
        names_by_date = {}
        # Names are sorted, so a partition follows the single file for the same date and takes precedence.
        for match in filter(
            None, map(pattern.fullmatch, Folder(self.spark, self.path).names())
        ):
            with suppress(ValueError):
                names_by_date[dt.date.fromisoformat(match[1] or match[2])] = match[0]
        return names_by_date

    def _read(self, names: Sequence[str]) -> DataFrame:
        """Read the named reports as strings, then cast them. Records with the wrong field count are dropped."""
        fields = self.kind.schema.fields
        if not names:
            return create_empty_df(
                self.spark, StructType([*DATED_LINES_SCHEMA[:2], *fields])
            )
        string_schema = schemas.struct(
            **{field.name: schemas.STRING for field in fields}
        )
        reader = self.spark.read.schema(string_schema).options(
            **CSV_OPTIONS, multiLine=True, mode="DROPMALFORMED"
        )
        raw_df = reader.csv(
            [f"{self.path}/{name}" for name in names], recursiveFileLookup=True
        )
        part_no = coalesce(
            regexp_extract("_metadata.file_name", r"\Apart-([0-9]+)", 1).try_cast(
                "long"
            ),
            lit(0),
        )
        records = raw_df.select(
            (
                part_no * ROWS_PER_TASK + monotonically_increasing_id() % ROWS_PER_TASK
            ).alias("line_id"),
            regexp_extract("_metadata.file_path", rf".*[/=]{FILE_DATE_PATTERN}[/_]", 1)
            .cast("date")
            .alias("run_date"),
            *string_schema.names,
        )
        # Spark only validates the field count when all columns are read; the array prevents column pruning.
        with_fields = with_column_evaluated_once(
            records,
            "fields",
            array(*[coalesce(name, lit("")) for name in string_schema.names]),
        )
        return _cast_records(with_fields, self.kind)


def _cast_records(records: DataFrame, kind: ReportKind) -> DataFrame:
    columns = [
        _parse_field(get("fields", index), field)
        for index, field in enumerate(kind.schema.fields)
    ]
    return records.select("line_id", "run_date", *columns)


def _format_field(field: StructField) -> Column:
    """Format a column for CSV output, writing booleans as ``True`` or ``False``."""
    column = col(field.name)
    return (
        initcap(column.cast("string")).alias(field.name)
        if field.dataType == schemas.BOOLEAN
        else column
    )


def _parse_field(text: Column, field: StructField) -> Column:
    """Parse a string column as the field's declared type."""
    parsers = {
        schemas.STRING: lambda value: value,
        schemas.BOOLEAN: lambda value: lower(value) == "true",
        schemas.DOUBLE: parse_double,
        schemas.INT: lambda value: parse_whole_part(value).try_cast("int"),
        schemas.LONG: parse_whole_part,
        schemas.DATE: parse_date,
    }
    return parsers[field.dataType](text).alias(field.name)
