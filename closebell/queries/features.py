"""Queries for the end-to-end feature jobs and their individual steps."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebell import schemas
from closebell.operators.bars import filter_to_years, filter_to_universe
from closebell.operators.features import (
    feature_totals,
    compute_features_for_years,
    rebuild_flags,
)
from closebell.operators.frames import union_by_name
from closebell.operators.ingest import merge_missing
from closebell.plans.features import (
    backfill_features,
    catch_up_features,
    refresh_corrected_features,
    run_features,
)
from closebell.plans.maintenance import upgrade_features
from closebell.queries.common import RUN_DATE, RUN_YEAR_START, create_scratch_lake
from closebell.queries.sql_steps import (
    BAR_COLUMNS,
    FEATURE_COLUMNS,
    FLAG_COLUMNS,
    YEAR,
    features_sql,
    signals_sql,
    build_statement,
)
from closebell.sources.tables import TableCatalog

NEW_YEAR_FIRST_RUN = RUN_YEAR_START - dt.timedelta(days=2)
NEW_YEAR_LAST_RUN = RUN_YEAR_START + dt.timedelta(days=2)


def universe_semi_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter bars to the tickers in the universe."""
    tables = TableCatalog(spark, sf_dir)
    return filter_to_universe(tables.bars(), tables.universe())


UNIVERSE_SEMI_JOIN_SQL = build_statement(
    f"SELECT {BAR_COLUMNS} FROM first_loads SEMI JOIN listed_tickers USING (ticker)"
)


def current_year_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the run year's features for tickers in the universe, without merging with stored rows."""
    tables = TableCatalog(spark, sf_dir)
    return compute_features_for_years(tables.bars(), [RUN_DATE.year], tables.universe())


CURRENT_YEAR_FEATURES_SQL = build_statement(f"""
    SELECT {FEATURE_COLUMNS} FROM recent_features SEMI JOIN listed_tickers USING (ticker)
    WHERE year(date) = {YEAR}""")


def merge_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the feature merge, returning the run year's stored rows plus those that would be inserted."""
    stored_features = filter_to_years(
        TableCatalog(spark, sf_dir).features(), [RUN_DATE.year]
    )
    return merge_missing(stored_features, current_year_features(spark, sf_dir))


MERGE_FEATURES_SQL = build_statement(f"""
    SELECT {FEATURE_COLUMNS}, false AS added FROM kept_features WHERE year(date) = {YEAR}
    UNION ALL
    SELECT {FEATURE_COLUMNS}, true
    FROM recent_features SEMI JOIN listed_tickers USING (ticker) ANTI JOIN stored_features USING (ticker, date)
    WHERE year(date) = {YEAR}""")


def feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily feature job and return the run year's features, with inserted rows flagged as ``added``."""
    tables = TableCatalog(spark, sf_dir)
    lake = create_scratch_lake(spark).import_tables(features=tables.features())
    run_features(lake, tables.universe(), RUN_DATE, tables.bars())
    is_added = col("written_on").isNotNull().alias("added")
    return lake.features.read([RUN_DATE.year]).select(*schemas.FEATURES.names, is_added)


FEATURE_TABLE_SQL = MERGE_FEATURES_SQL


def feature_run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the summary metrics the daily feature job will report, using only ticker and date keys."""
    tables = TableCatalog(spark, sf_dir)
    dates = union_by_name(
        tables.read(name).select(*schemas.SERIES_KEY)
        for name in ("bars", "stored_features")
    )
    return feature_totals(tables.universe(), dates, RUN_DATE)


FEATURE_RUN_SUMMARY_SQL = build_statement(f"""
    SELECT (SELECT count(*) FROM listed_tickers) AS tickers, count(*) AS feature_rows
    FROM (SELECT ticker, date FROM bars UNION SELECT ticker, date FROM stored_features)
    SEMI JOIN listed_tickers USING (ticker) WHERE year(date) = {YEAR}""")


def new_year_feature_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catch up five daily runs across the year boundary on an empty lake and return the features written."""
    tables = TableCatalog(spark, sf_dir)
    lake = create_scratch_lake(spark)
    catch_up_features(
        lake, tables.universe(), NEW_YEAR_FIRST_RUN, NEW_YEAR_LAST_RUN, tables.bars()
    )
    return lake.features.read()


NEW_YEAR_FEATURE_RUNS_SQL = build_statement(f"""
    SELECT {FEATURE_COLUMNS}, min(run_date)::DATE AS written_on
    FROM yearly_features SEMI JOIN listed_tickers USING (ticker)
    JOIN generate_series(DATE '{NEW_YEAR_FIRST_RUN}', DATE '{NEW_YEAR_LAST_RUN}', INTERVAL 1 DAY) runs(run_date)
        ON year(run_date) = year(date) AND date < run_date
    GROUP BY ALL""")


def feature_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill missing features for all years and return the inserted rows."""
    tables = TableCatalog(spark, sf_dir)
    lake = create_scratch_lake(spark).import_tables(features=tables.features())
    return backfill_features(lake, tables.universe(), bars=tables.bars())


FEATURE_BACKFILL_SQL = build_statement(
    f"""
    SELECT {FEATURE_COLUMNS}
    FROM yearly_features SEMI JOIN listed_tickers USING (ticker) ANTI JOIN stored_features USING (ticker, date)"""
)


def feature_correction_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the run year's features from the latest load of each bar and return the rewritten rows."""
    return refresh_corrected_features(
        create_scratch_lake(spark), TableCatalog(spark, sf_dir).read("bars"), RUN_DATE
    )


FEATURE_CORRECTION_REFRESH_SQL = build_statement(
    f"""
    SELECT {FEATURE_COLUMNS}, changed_from, [{FLAG_COLUMNS}] <> old_flags AS flags_changed
    FROM new_features
    JOIN (SELECT ticker, date, [{FLAG_COLUMNS}] AS old_flags FROM recent_signals) USING (ticker, date)
    JOIN changes USING (ticker)
    WHERE year(date) = {YEAR} AND date >= changed_from""",
    last_loads=f"""
        SELECT *, coalesce(adjusted_close, close) AS px FROM all_loads WHERE year(date) IN ({YEAR - 1}, {YEAR})
        QUALIFY bar_id = max(bar_id) OVER (PARTITION BY ticker, date)""",
    new_signals=signals_sql("last_loads"),
    new_features=features_sql("new_signals"),
    changes="""
        SELECT ticker, min(date) AS changed_from FROM first_loads a JOIN last_loads b USING (ticker, date)
        WHERE abs(a.px - b.px) > 1e-9 OR (a.px IS NULL) <> (b.px IS NULL) GROUP BY ticker""",
)


def backfill_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the four signal flags for each stored feature row, recomputing those missing from older files."""
    return rebuild_flags(TableCatalog(spark, sf_dir).features()).select(
        "ticker", "date", *schemas.SIGNAL_FLAGS
    )


BACKFILL_FLAGS_SQL = build_statement(
    f"SELECT ticker, date, {FLAG_COLUMNS} FROM flagged_features"
)


def feature_schema_upgrade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate stored features to a lake with the current schema and return the rows written."""
    return upgrade_features(
        [TableCatalog(spark, sf_dir).read("stored_features")],
        create_scratch_lake(spark),
    )


FEATURE_SCHEMA_UPGRADE_SQL = build_statement("SELECT * FROM flagged_features")
