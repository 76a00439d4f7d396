"""Queries for the end-to-end daily ingest, its individual steps, backfills and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from closebell import schemas
from closebell.operators import ingest
from closebell.operators.bars import filter_to_years
from closebell.operators.date_sets import (
    get_distinct_ticker_dates,
    split_join_candidates,
)
from closebell.operators.frames import conform_to_schema, union_by_name
from closebell.plans.ingest import (
    apply_corrections,
    backfill_history,
    parse_landing,
    plan_batch,
    run_ingest,
)
from closebell.queries.common import RUN_DATE, create_scratch_lake
from closebell.queries.sql_steps import BAR_COLUMNS, TODAY, YEAR, build_statement
from closebell.sources import payloads
from closebell.sources.lake import Lake
from closebell.sources.manifest_files import read_manifest_files, write_manifest_files
from closebell.sources.manifests import get_manifest_rejects
from closebell.sources.tables import TableCatalog
from closebell.workspace import materialize, run_concurrently

LANDED_COLUMNS = ("payload_id", "element_no", *schemas.BARS.names)
MANIFEST_COLUMNS = (
    "ticker",
    "exchange",
    "min_date",
    "max_date",
    "row_count",
    "updated_at",
)


def _build_plan(tables: TableCatalog) -> DataFrame:
    return ingest.fetch_plan(tables.universe(), tables.manifests(), RUN_DATE)


def _build_batch(tables: TableCatalog) -> DataFrame:
    return ingest.build_ingest_batch(tables.landed(), _build_plan(tables))


def universe_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct tickers in the universe."""
    return TableCatalog(spark, sf_dir).universe()


UNIVERSE_SCAN_SQL = build_statement(
    "SELECT ticker, line_count, first_line_id FROM listed_tickers"
)


def payload_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse vendor payload elements with valid dates into typed bars, deduplicating redelivered payloads."""
    parsed_payloads = payloads.parse_payloads(
        TableCatalog(spark, sf_dir).read("payloads"), once_each=True
    )
    return payloads.landed_bars(parsed_payloads).select(*LANDED_COLUMNS)


PAYLOAD_INGEST_SQL = build_statement(
    f"SELECT payload_id, element_no, {BAR_COLUMNS} FROM landed_bars"
)


def payload_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid payloads and elements, and return them with their rejection reasons."""
    parsed_payloads = payloads.parse_payloads(
        TableCatalog(spark, sf_dir).read("payloads"), RUN_DATE
    )
    quarantine = create_scratch_lake(spark).rejected_payloads
    quarantine.add(payloads.get_payload_rejects(parsed_payloads), run=str(RUN_DATE))
    return quarantine.read().select("payload_id", "element_no", "ticker", "reason")


PAYLOAD_REJECTS_SQL = build_statement(f"""
    SELECT payload_id, -1 AS element_no, ticker,
        CASE WHEN http_status = 200 THEN 'not_array' ELSE 'http_error' END AS reason
    FROM distinct_payloads WHERE elements IS NULL
    UNION ALL
    SELECT payload_id, element_no, ticker, CASE WHEN date IS NULL THEN 'bad_date' ELSE 'future_date' END
    FROM payload_elements WHERE date IS NULL OR date > {TODAY}""")


def manifest_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all manifests as a typed cursor table, also quarantining those that cannot be parsed."""
    manifests = TableCatalog(spark, sf_dir).manifests()
    create_scratch_lake(spark).rejected_manifests.add(
        get_manifest_rejects(manifests), run=str(RUN_DATE)
    )
    return manifests.drop("body")


MANIFEST_SCAN_SQL = build_statement(
    "SELECT ticker, state, exchange, min_date, max_date, row_count, updated_at FROM typed_manifests"
)


def cursor_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the manifest cursor (last stored date) for each ticker in the universe."""
    tables = TableCatalog(spark, sf_dir)
    return ingest.lookup_cursors(tables.universe(), tables.manifests())


CURSOR_LOOKUP_SQL = build_statement("SELECT ticker, cursor_date FROM planned_ranges")


def fetch_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date range to fetch from the vendor for each ticker in the universe."""
    return _build_plan(TableCatalog(spark, sf_dir))


FETCH_PLAN_SQL = build_statement("SELECT * FROM planned_ranges")


def conform_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform landed bars to the nine-column bar schema and drop exact duplicates."""
    return conform_to_schema(
        TableCatalog(spark, sf_dir).landed(), schemas.BARS
    ).distinct()


CONFORM_BARS_SQL = build_statement(f"SELECT DISTINCT {BAR_COLUMNS} FROM landed_bars")


def drop_future_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter out landed bars dated after the run date."""
    return ingest.drop_future_bars(payload_ingest(spark, sf_dir), RUN_DATE)


DROP_FUTURE_BARS_SQL = build_statement(
    f"SELECT payload_id, element_no, {BAR_COLUMNS} FROM landed_bars WHERE date <= {TODAY}"
)


def dedup_keep_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate landed bars by ticker and date, keeping the first to arrive."""
    return ingest.keep_first_landed(TableCatalog(spark, sf_dir).landed()).select(
        *LANDED_COLUMNS
    )


DEDUP_KEEP_FIRST_SQL = build_statement(
    f"SELECT payload_id, element_no, {BAR_COLUMNS} FROM first_landed"
)


def payload_range_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the daily batch from the first-landed bars within each ticker's planned date range."""
    return _build_batch(TableCatalog(spark, sf_dir)).select(*schemas.BARS.names)


PAYLOAD_RANGE_JOIN_SQL = build_statement("SELECT * FROM batch_bars")


def ingest_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the daily ingest outcome for each ticker in the universe: skipped, no data or updated."""
    tables = TableCatalog(spark, sf_dir)
    plan = _build_plan(tables)
    return ingest.ingest_outcomes(
        plan, ingest.build_ingest_batch(tables.landed(), plan)
    )


INGEST_OUTCOMES_SQL = build_statement("SELECT * FROM ticker_outcomes")


def ingest_run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary metrics for the daily ingest."""
    return ingest.compute_ingest_totals(ingest_outcomes(spark, sf_dir))


INGEST_RUN_SUMMARY_SQL = build_statement("""
    SELECT count(*) AS tickers, count(*) FILTER (outcome = 'updated') AS updated,
        tickers - updated AS skipped, coalesce(sum(batch_rows), 0)::BIGINT AS rows_added
    FROM ticker_outcomes""")


def union_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union all stored loads with all landed bars, preserving each row's source ID."""
    loaded_bars = conform_to_schema(
        TableCatalog(spark, sf_dir).read("bars"), schemas.LOADED_BARS
    )
    return union_by_name([loaded_bars, payload_ingest(spark, sf_dir)])


UNION_PARTITIONS_SQL = build_statement(f"""
    SELECT bar_id, {BAR_COLUMNS} FROM all_loads
    UNION ALL BY NAME
    SELECT payload_id, element_no, {BAR_COLUMNS} FROM landed_bars""")


def merge_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the daily merge, returning the stored bars plus the batch rows that would be inserted."""
    tables = TableCatalog(spark, sf_dir)
    return ingest.merge_missing(tables.bars(), _build_batch(tables))


MERGE_BARS_SQL = build_statement("SELECT * FROM merged_bars")


def stored_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ticker's distinct stored dates in the run year and the previous year."""
    return get_distinct_ticker_dates(
        filter_to_years(
            TableCatalog(spark, sf_dir).read("bars"), ingest.get_history_years(RUN_DATE)
        )
    )


STORED_DATES_SQL = (
    f"SELECT DISTINCT ticker, date FROM bars WHERE year(date) IN ({YEAR - 1}, {YEAR})"
)


def known_dates_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct ticker-date pairs across recent stored bars and the daily batch."""
    tables = TableCatalog(spark, sf_dir)
    return get_distinct_ticker_dates(
        ingest.get_known_dates(tables.read("bars"), _build_batch(tables), RUN_DATE)
    )


KNOWN_DATES_UNION_SQL = build_statement("SELECT * FROM known_dates")


def manifest_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the min, max and count of each ticker's known dates."""
    tables = TableCatalog(spark, sf_dir)
    return ingest.compute_manifest_stats(
        ingest.get_known_dates(tables.read("bars"), _build_batch(tables), RUN_DATE),
        RUN_DATE,
    )


MANIFEST_STATS_SQL = build_statement(f"""
    SELECT ticker, min(date) AS min_date, max(date) AS max_date, count(*) AS row_count, {TODAY} AS updated_at
    FROM known_dates GROUP BY ticker""")


def _write_refreshed_manifests(tables: TableCatalog) -> tuple[DataFrame, DataFrame]:
    """Replace updated tickers' manifests in a scratch store and return (refreshed manifests, all manifests)."""
    store = create_scratch_lake(tables.spark).manifests

    def build_manifests() -> DataFrame:
        batch = materialize(_build_batch(tables).select("ticker", "exchange", "date"))
        return materialize(
            ingest.build_refreshed_manifests(tables.read("bars"), batch, RUN_DATE)
        )

    refreshed, _ = run_concurrently(
        tables.spark,
        build_manifests,
        lambda: store.import_texts(tables.read("manifests")),
    )
    store.replace(refreshed)
    return refreshed, store.read()


def manifest_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the refreshed manifests, then read back the state and cursor of every manifest."""
    _, manifests = _write_refreshed_manifests(TableCatalog(spark, sf_dir))
    return manifests.select("ticker", "state", "max_date")


MANIFEST_SINK_SQL = build_statement("""
    SELECT ticker, CASE WHEN refreshed THEN 'ok' ELSE state END AS state, m.max_date
    FROM merged_manifests m LEFT JOIN typed_manifests USING (ticker)""")


def manifest_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all manifests after the daily ingest, with replaced ones flagged as ``refreshed``."""
    refreshed, manifests = _write_refreshed_manifests(TableCatalog(spark, sf_dir))
    refresh_flags = refreshed.select("ticker", lit(True).alias("refreshed"))
    return (
        manifests.select(*MANIFEST_COLUMNS)
        .join(refresh_flags, "ticker", "left")
        .fillna({"refreshed": False})
    )


MANIFEST_REFRESH_SQL = build_statement("SELECT * FROM merged_manifests")


def _create_pre_ingest_lake(tables: TableCatalog) -> Lake:
    """Create a scratch lake seeded with the stored bars, manifests and landed vendor payloads."""
    lake = create_scratch_lake(tables.spark)
    run_concurrently(
        tables.spark,
        lambda: lake.import_tables(
            bars=tables.bars(), manifest_texts=tables.read("manifests")
        ),
        lambda: parse_landing(lake, RUN_DATE, tables.read("payloads")),
    )
    return lake


def daily_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily ingest and return all bars in the lake, with inserted rows flagged as ``added``."""
    tables = TableCatalog(spark, sf_dir)
    lake = _create_pre_ingest_lake(tables)
    run_ingest(lake, tables.universe(), RUN_DATE)
    return lake.bars.read().select(
        *schemas.BARS.names, col("payload_id").isNotNull().alias("added")
    )


DAILY_INGEST_SQL = MERGE_BARS_SQL


def ingest_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rerun an ingest interrupted before its manifest write and return each ticker's bar stats and cursor."""
    tables = TableCatalog(spark, sf_dir)
    interrupted_lake = _create_pre_ingest_lake(tables)
    _, batch = plan_batch(interrupted_lake, tables.universe(), RUN_DATE)
    interrupted_lake.bars.insert_missing(batch)

    lake = Lake.open(spark, interrupted_lake.root)
    run_ingest(lake, tables.universe(), RUN_DATE)
    bar_stats = (
        lake.bars.read()
        .groupBy("ticker")
        .agg(
            count("*").alias("bar_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("close").alias("close_sum"),
        )
    )
    cursors = lake.manifests.read().select(
        "ticker", col("max_date").alias("cursor_date")
    )
    return bar_stats.join(cursors, "ticker", "full").fillna({"bar_count": 0})


INGEST_RESTART_SQL = build_statement("""
    SELECT ticker, count(date) AS bar_count, min(date) AS first_date, max(date) AS last_date,
        sum(close) AS close_sum, max(max_date) AS cursor_date
    FROM merged_bars FULL JOIN merged_manifests USING (ticker) GROUP BY ticker""")


def manifest_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily ingest, export the cursors and return every file in the lake's manifest directory."""
    tables = TableCatalog(spark, sf_dir)
    lake = create_scratch_lake(spark)
    folder = lake.manifests.files_path
    run_concurrently(
        spark,
        lambda: lake.bars.create(tables.bars()),
        lambda: write_manifest_files(tables.read("manifests"), folder),
    )
    run_ingest(
        Lake.open(spark, lake.root),
        tables.universe(),
        RUN_DATE,
        tables.read("payloads"),
    )
    exported = lake.manifests.export_files().withColumn("rewritten", lit(True))
    files = (
        read_manifest_files(spark, folder)
        .join(exported, "ticker", "left")
        .fillna({"rewritten": False})
    )
    relative_path = concat_ws(
        "/", lit(folder.removeprefix(f"{lake.root}/")), "file_name"
    )
    return files.select("ticker", relative_path.alias("path"), "body", "rewritten")


def _ascii_json_sql(text: str) -> str:
    """Build a SQL expression that encodes ``text`` as a JSON string with non-ASCII characters escaped."""
    return rf"""array_to_string(list_transform(string_split(to_json({text})::VARCHAR, ''), lambda c: CASE
        WHEN unicode(c) < 127 THEN c WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
        ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024) END), '')"""


MANIFEST_EXPORT_SQL = build_statement(f"""
    SELECT ticker, 'meta/manifests/' || replace(ticker, '/', '%2F') || '.json' AS path,
        CASE WHEN refreshed THEN concat_ws(chr(10), '{{',
            '  "ticker": ' || {_ascii_json_sql("ticker")} || ',', '  "exchange": ' || {_ascii_json_sql("exchange")} || ',',
            '  "min_date": "' || min_date || '",', '  "max_date": "' || max_date || '",',
            '  "rows": ' || row_count || ',', '  "updated_at": "' || updated_at || '"', '}}') ELSE body END AS body,
        refreshed AS rewritten
    FROM merged_manifests LEFT JOIN manifests USING (ticker)""")


def history_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the lake from all landed payloads and return the inserted bars."""
    tables = TableCatalog(spark, sf_dir)
    lake = create_scratch_lake(spark).import_tables(bars=tables.bars())
    return backfill_history(lake, RUN_DATE, tables.read("payloads"))


HISTORY_BACKFILL_SQL = build_statement(f"""
    SELECT {BAR_COLUMNS}, payload_id,
        CASE WHEN first_date IS NULL THEN 'new_ticker' WHEN date < first_date THEN 'before'
            WHEN date > last_date THEN 'after' ELSE 'inside' END AS placement
    FROM first_landed
    ANTI JOIN bars USING (ticker, date)
    LEFT JOIN (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY ticker)
        USING (ticker)
    WHERE date <= {TODAY}""")


def correction_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert vendor corrections and return every bar in the lake with its upsert outcome."""
    tables = TableCatalog(spark, sf_dir)
    lake = create_scratch_lake(spark).import_tables(bars=tables.bars())
    outcomes = apply_corrections(lake, RUN_DATE, tables.read("payloads")).select(
        "ticker", "date", "outcome"
    )
    candidate_bars, unmatched_bars = split_join_candidates(lake.bars.read(), outcomes)
    labeled_bars = union_by_name(
        [
            candidate_bars.join(outcomes.hint("merge"), ["ticker", "date"], "left"),
            unmatched_bars,
        ]
    ).fillna({"outcome": "kept"})
    return labeled_bars.select(*schemas.BARS.names, "outcome")


CORRECTION_UPSERT_SQL = build_statement(
    f"""
    SELECT date, {", ".join(f'coalesce(v.{name}, s.{name}) AS "{name}"' for name in schemas.BAR_VALUES)},
        ticker, coalesce(s.exchange, v.exchange) AS exchange,
        CASE WHEN s.bar_id IS NULL THEN 'inserted'
            WHEN {" OR ".join(f"coalesce(v.{n}, s.{n}) IS DISTINCT FROM s.{n}" for n in schemas.BAR_VALUES)}
            THEN 'updated' ELSE 'kept' END AS outcome
    FROM first_loads s FULL JOIN (FROM last_landed WHERE date < {TODAY}) v USING (ticker, date)"""
)
