"""End-to-end CLI tests, from input files to published reports."""

from pathlib import Path

import pandas as pd
import pytest

from closebell import schemas
from closebell.cli import build_parser
from closebell.plans import nightly
from closebell.plans.analyses import ANALYSES, AnalysisInputs
from closebell.queries.catalog import all_queries
from closebell.sources.lake import Lake
from tests.builders import (
    make_bar,
    day,
    with_load_ids,
    make_response,
    collect_sorted_tuples,
    weekdays,
    write_table,
)
from tests.stops import SimulatedCrash, crash_before_call


@pytest.fixture
def run(spark, lake, tmp_path, capsys):
    """Seed the landing zone with one response and provide a CLI runner that returns stdout."""
    universe_path = tmp_path / "watch.txt"
    universe_path.write_text("A\nB\n")
    closes = {
        str(date): float(i + 1) for i, date in enumerate(weekdays("2024-12-20", 10))
    }
    write_table(
        Path(lake.landing_path, "first.parquet"),
        [make_response(1, "A", closes)],
        schemas.PAYLOADS,
    )

    def run_command(command_line: str) -> str:
        argv = command_line.format(
            lake=f"--root {lake.root}",
            universe=f"--universe {universe_path}",
            tmp=tmp_path,
        ).split()
        arguments = vars(build_parser().parse_args(argv))
        arguments.pop("command")(spark, **arguments)
        return capsys.readouterr().out

    return run_command


def test_nightly_recovers_from_crash_between_jobs_across_year_boundary(
    run, lake, tmp_path
):
    output = run("nightly {lake} {universe} --run-date 2024-12-31")
    assert "ingest: tickers=2 updated=1 skipped=1 rows_added=6" in output
    assert "features: tickers=2 feature_rows=6" in output

    with crash_before_call(nightly, "run_features"), pytest.raises(SimulatedCrash):
        run("nightly {lake} {universe} --run-date 2025-01-03")
    run("nightly {lake} {universe} --run-date 2025-01-03")

    assert collect_sorted_tuples(lake.bars.read(), "close") == [
        (close,) for close in range(2, 11)
    ]
    assert collect_sorted_tuples(lake.features.read(), "px") == [
        (px,) for px in (2, 3, 4, 5, 6, 7, 9, 10)
    ]
    assert collect_sorted_tuples(lake.signal_reports.read(), "run_date", "px") == [
        ("2024-12-31", 7),
        ("2025-01-03", 10),
    ]
    assert collect_sorted_tuples(
        lake.health_reports.latest().rows, "max_date", "status"
    ) == [("2025-01-02", "ok")]
    assert "archive: reports=2 newest=2025-01-03" in run(
        "latest-report {lake} --out {tmp}/copy"
    )
    assert collect_sorted_tuples(
        lake.spark.read.csv(f"{tmp_path}/copy", header=True), "ticker", "px"
    ) == [("A", "10.0")]


def test_each_job_runs_standalone(run, lake):
    assert "updated=1" in run("ingest {lake} {universe} --run-date 2025-01-03")
    assert collect_sorted_tuples(lake.ingest_reports.read(), "ticker", "outcome") == [
        ("A", "updated"),
        ("B", "no_new_rows"),
    ]
    assert "feature_rows=2" in run("features {lake} {universe} --run-date 2025-01-03")
    assert "signals: rows=1" in run("signals {lake} {universe} --run-date 2025-01-03")
    assert "health: rows=1" in run("health {lake} --run-date 2025-01-03")
    assert "manifests=1" in run("export-manifests {lake}")
    assert "retired: False=1" in run("retire {lake} --archive {tmp}/archive {universe}")


def test_repair_and_backfill_commands(run):
    assert "new_ticker=8" in run("backfill-history {lake} --run-date 2024-12-31")
    assert "inserted=2" in run("apply-corrections {lake} --run-date 2025-01-03")
    assert "missing=1" in run("repair-manifests {lake} --run-date 2025-01-03")
    run("catch-up-features {lake} {universe} --since 2024-12-31 --run-date 2025-01-03")
    assert "rows_added=1" in run("backfill-features {lake} {universe}")
    assert "reports=2 rows=2" in run(
        "rebuild-signals {lake} {universe} --since 2025-01-02 --run-date 2025-01-03"
    )
    assert "rows_in=10 rows_out=10" in run("compact {lake} --out {tmp}/new --by-ticker")
    assert "False=10" in run("upgrade-features {lake} --out {tmp}/new")


def test_converts_lake_with_inferred_schemas(run, spark, lake, tmp_path):
    columns_by_ticker = {
        "A": {"close": [1, 2], "volume": [7.0, None]},
        "B": {"close": [1.5, None], "volume": [None, None]},
    }
    for ticker, values in columns_by_ticker.items():
        for table in (lake.bars, lake.features):
            partition_dir = Path(
                table.path, "exchange=X", f"ticker={ticker}", "year=2025"
            )
            partition_dir.mkdir(parents=True)
            keys = {
                "date": weekdays("2025-01-02", 2),
                "ticker": ticker,
                "exchange": "X",
            }
            pd.DataFrame(keys | values | {"rsi14": values["close"]}).to_parquet(
                partition_dir / "part-000.parquet"
            )
    run("compact {lake} --out {tmp}/new --untyped")
    run("upgrade-features {lake} --out {tmp}/new --untyped")

    converted = Lake(spark, f"{tmp_path}/new")
    assert collect_sorted_tuples(converted.bars.read(), "close", "volume") == [
        (None, None),
        (1.0, 7),
        (1.5, None),
        (2.0, None),
    ]
    assert converted.features.read().where("rsi_oversold").count() == 3


def test_commands_on_loaded_bars_table(run, tmp_path):
    loaded_bars = with_load_ids(
        [make_bar("A", "2025-01-02", 1.0), make_bar("A", "2025-01-02", 2.0)]
    )
    write_table(tmp_path / "loads" / "first.parquet", loaded_bars, schemas.LOADED_BARS)
    write_table(tmp_path / "days.parquet", loaded_bars[:1], schemas.TRADING_DAYS)
    assert "versions=2" in run("bar-history --source {tmp}/loads --out {tmp}/history")
    assert "rows_written=1" in run(
        "refresh-features {lake} --source {tmp}/loads --run-date 2025-01-03"
    )
    validate_command = "validate-bars --source {tmp}/loads --calendar {tmp}/days.parquet --out {tmp}/new --run-date 2025-01-03"
    assert "repeated_date=1" in run(validate_command)


def test_stream_and_analyze_commands(run, spark, lake, tmp_path):
    run("stream-ingest {lake} {universe}")
    run(f"stream --table freshness --source {lake.landing_path} --out {{tmp}}/live")
    assert list(tmp_path.glob("live/table/*/*.parquet"))
    run("analyze --analysis risk_summary {lake} --run-date 2025-01-03 --out {tmp}/risk")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/risk/rows"), "year", "bar_count"
    ) == [(2024, 8), (2025, 2)]
    with pytest.raises(ValueError, match="needs a calendar"):
        run(
            "analyze --analysis missing_sessions {lake} --run-date 2025-01-03 --out {tmp}/gaps"
        )


def test_query_and_import_flat_exports(run, spark, awkward, tmp_path):
    assert "stale_tickers" in run(f"query --name stale_count --source {awkward.folder}")
    run(f"import-tables --source {awkward.folder} --out {{tmp}}/imported")
    assert (
        Lake(spark, f"{tmp_path}/imported").bars.read().count()
        == awkward.bars().count()
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_every_analysis_accepts_an_empty_lake(name, lake, empty, tmp_path):
    (tmp_path / "watch.txt").write_text("\n")
    paths = [
        f"{tmp_path}/model",
        f"{tmp_path}/watch.txt",
        f"{empty.folder}/trading_days.parquet",
    ]
    assert name in all_queries()
    assert ANALYSES[name](
        AnalysisInputs(lake, day("2025-01-03"), *paths, "INDEX")
    ).isEmpty()
