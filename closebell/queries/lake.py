"""Queries that write, read and maintain lake tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number, year

from closebell import schemas
from closebell.operators.ingest import (
    drop_future_bars,
    keep_first_landed,
    get_history_years,
)
from closebell.plans.maintenance import (
    compact_bars,
    repair_manifests,
    validate_bars,
    write_bar_history,
)
from closebell.plans.retirement import retire_tickers
from closebell.queries.common import RUN_DATE, create_scratch_lake
from closebell.queries.sql_steps import BAR_COLUMNS, TODAY, YEAR, build_statement
from closebell.sources.tables import TableCatalog
from closebell.workspace import new_scratch_path


def partitioned_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write deduplicated landed bars up to the run date to an empty lake and read them back."""
    table = create_scratch_lake(spark).bars
    table.append(
        keep_first_landed(
            drop_future_bars(TableCatalog(spark, sf_dir).landed(), RUN_DATE)
        )
    )
    return table.read()


PARTITIONED_SINK_SQL = build_statement(
    f"SELECT {BAR_COLUMNS}, payload_id FROM first_landed WHERE date <= {TODAY}"
)


def recent_bars_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read bars from the lake partitions for the run year and the previous year."""
    lake = create_scratch_lake(spark).import_tables(
        bars=TableCatalog(spark, sf_dir).bars()
    )
    return lake.bars.read(get_history_years(RUN_DATE)).select(*schemas.BARS.names)


RECENT_BARS_SCAN_SQL = build_statement(
    f"SELECT {BAR_COLUMNS} FROM first_loads WHERE year(date) IN ({YEAR - 1}, {YEAR})"
)


def features_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read features from the lake partitions for the run year and the previous year."""
    lake = create_scratch_lake(spark).import_tables(
        features=TableCatalog(spark, sf_dir).read("stored_features")
    )
    return lake.features.read(get_history_years(RUN_DATE)).select(
        *schemas.FEATURES.names
    )


FEATURES_SCAN_SQL = build_statement(
    f"SELECT * FROM kept_features WHERE year(date) IN ({YEAR - 1}, {YEAR})"
)


def series_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each bar's physical row position within its exchange, ticker and year in a newly written lake."""
    lake = create_scratch_lake(spark).import_tables(
        bars=TableCatalog(spark, sf_dir).bars()
    )
    load_order_window = Window.partitionBy("exchange", "ticker", year("date")).orderBy(
        "load_order"
    )
    position = row_number().over(load_order_window).alias("position")
    return lake.bars.read_in_load_order().select("exchange", "ticker", "date", position)


SERIES_ORDER_SQL = build_statement("""
    SELECT exchange, ticker, date,
        (row_number() OVER (PARTITION BY exchange, ticker, year(date) ORDER BY date))::INT AS position
    FROM first_loads""")


def lake_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate and rewrite the loaded bars, and return reconciliation stats per ticker and year."""
    return compact_bars(
        TableCatalog(spark, sf_dir).read("bars"), create_scratch_lake(spark)
    )


LAKE_COMPACTION_SQL = build_statement("""
    SELECT b.exchange, b.ticker, year(b.date)::INT AS year, count(*) AS rows_in, count(k.bar_id) AS rows_out,
        min(k.date) AS first_date, max(k.date) AS last_date, sum(k.close) AS close_sum,
        sum(k.volume)::BIGINT AS volume_sum
    FROM bars b LEFT JOIN first_loads k ON b.bar_id = k.bar_id GROUP BY ALL""")


def manifest_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reset cursors that are out of sync with the stored bars and return the issue found for each."""
    tables = TableCatalog(spark, sf_dir)
    lake = create_scratch_lake(spark).import_tables(
        manifest_texts=tables.read("manifests")
    )
    return repair_manifests(lake, RUN_DATE, tables.read("bars"))


MANIFEST_REPAIR_SQL = build_statement("""
    SELECT ticker,
        CASE WHEN state IS NULL THEN 'missing' WHEN max_date IS NULL THEN 'no_cursor'
            WHEN last_stored IS NULL THEN 'no_bars' WHEN max_date < last_stored THEN 'behind'
            ELSE 'ahead' END AS issue,
        max_date AS cursor_date, last_stored, (max_date - last_stored)::INT AS days_off
    FROM typed_manifests
    FULL JOIN (SELECT ticker, max(date) AS last_stored FROM bars GROUP BY ticker) USING (ticker)
    WHERE max_date IS DISTINCT FROM last_stored""")


def ticker_retirement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive tickers that are not in the universe and return per-ticker row counts for both lakes."""
    tables = TableCatalog(spark, sf_dir)
    live = create_scratch_lake(spark).import_tables(
        tables.bars(), tables.features(), tables.read("manifests")
    )
    return retire_tickers(live, create_scratch_lake(spark), tables.universe())


TICKER_RETIREMENT_SQL = build_statement(
    """
    SELECT ticker, retired, if(retired, 0, bar_rows) AS live_bars, if(retired, bar_rows, 0) AS archived_bars,
        if(retired, 0, feature_rows) AS live_features, if(retired, feature_rows, 0) AS archived_features,
        CASE WHEN NOT has_manifest THEN 'none' WHEN retired THEN 'archive' ELSE 'live' END AS manifest_place
    FROM holdings""",
    holdings="""
        SELECT ticker, count(DISTINCT bar_date) AS bar_rows, count(DISTINCT feature_date) AS feature_rows,
            count(body) > 0 AS has_manifest,
            ticker NOT IN (SELECT ticker FROM listed_tickers) AND EXISTS (FROM listed_tickers) AS retired
        FROM (
            SELECT ticker, date AS bar_date FROM bars
            UNION ALL BY NAME SELECT ticker, date AS feature_date FROM stored_features
            UNION ALL BY NAME FROM manifests)
        GROUP BY ticker""",
)


def bar_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 history table containing every version of each bar."""
    return write_bar_history(
        TableCatalog(spark, sf_dir).read("bars"), new_scratch_path(spark, "bar-history")
    )


BAR_VERSION_HISTORY_SQL = build_statement(
    """
    SELECT ticker, date, version_no, open, high, low, close, adjusted_close, volume, min(bar_id) AS from_bar_id,
        lead(min(bar_id)) OVER (PARTITION BY ticker, date ORDER BY version_no) AS until_bar_id,
        count(*) AS copies
    FROM (SELECT *, (sum(is_new::INT) OVER (PARTITION BY ticker, date ORDER BY bar_id))::INT AS version_no FROM marked)
    GROUP BY ticker, date, version_no, open, high, low, close, adjusted_close, volume""",
    marked=f"""
        SELECT *, row_number() OVER w = 1
            OR {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in schemas.BAR_VALUES)} AS is_new
        FROM all_loads WINDOW w AS (PARTITION BY ticker, date ORDER BY bar_id)""",
)


def bar_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the loaded bars into valid and quarantined rows, and return all rule violations."""
    tables = TableCatalog(spark, sf_dir)
    return validate_bars(
        tables.read("bars"),
        tables.read("trading_days"),
        create_scratch_lake(spark),
        RUN_DATE,
    )


BAR_VALIDATION_SQL = build_statement("""
    SELECT * FROM (
        SELECT bar_id, unnest([
            CASE WHEN close IS NULL AND adjusted_close IS NULL THEN 'no_price' END,
            CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adjusted_close <= 0
                THEN 'non_positive_price' END,
            CASE WHEN high < low THEN 'high_below_low' END,
            CASE WHEN high >= low AND (open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high)
                THEN 'outside_range' END,
            CASE WHEN volume < 0 THEN 'negative_volume' END,
            CASE WHEN t.date IS NULL THEN 'closed_day' END,
            CASE WHEN bar_id NOT IN (SELECT bar_id FROM first_loads) THEN 'repeated_date' END
        ]) AS rule, ticker, b.date
        FROM all_loads b LEFT JOIN open_days t ON b.exchange = t.exchange AND b.date = t.date)
    WHERE rule IS NOT NULL""")
