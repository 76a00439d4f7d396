"""Tests for publishing reports and reading them from the archive."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from closebell import schemas
from closebell.operators.ranking import with_row_number
from closebell.plans.reports import (
    rebuild_signal_reports,
    run_health_report,
    run_signals_report,
)
from closebell.sources.files import Folder
from closebell.sources.lake import Lake
from tests.builders import (
    LARGE_DATA_CONF,
    get_file_mtimes,
    day,
    frame,
    make_manifest,
    make_bar_series,
    settings,
    collect_sorted_tuples,
    make_universe,
    write_table,
)
from tests.stops import SimulatedCrash, crash_before_call

RUN_DATE = day("2024-01-09")
SIGNALS_HEADER = (
    "ticker,date,px,bull_cross,bear_cross,rsi14,rsi_overbought,rsi_oversold"
)


def read_report_files(archive, run_date=RUN_DATE):
    """Return the lines of each CSV file in a report, ordered by file name."""
    return [
        path.read_text().splitlines()
        for path in sorted(Path(archive.path, f"run_date={run_date}").glob("*.csv"))
    ]


def make_features(spark, *tickers):
    rows = [
        {"ticker": ticker, "date": day("2024-01-08"), "rsi14": float(i)}
        for i, ticker in enumerate(tickers)
    ]
    return frame(spark, rows, schemas.FEATURES)


def test_signals_report_reads_last_two_years_with_legacy_schema(spark, lake):
    legacy_schema = schemas.struct(
        date=schemas.DATE,
        ticker=schemas.STRING,
        px=schemas.DOUBLE,
        rsi14=schemas.DOUBLE,
    )
    rows_by_year = {
        2022: [{"ticker": "GONE", "date": day("2022-12-30")}],
        2023: [
            {"ticker": "A", "date": day("2023-12-29")},
            {"ticker": "B", "date": day("2023-05-02"), "rsi14": 80.0},
        ],
        2024: [],
    }
    for year, rows in rows_by_year.items():
        write_table(
            Path(lake.features.path, "exchange=X", f"year={year}", "part-0.parquet"),
            rows,
            legacy_schema,
        )
    run_signals_report(lake, make_universe(spark, "A", "B", "GONE"), RUN_DATE)
    expected_lines = [
        "B,2023-05-02,,False,False,80.0,True,False",
        "A,2023-12-29,,False,False,,False,False",
    ]
    assert read_report_files(lake.signal_reports) == [[SIGNALS_HEADER, *expected_lines]]


def test_large_report_is_sorted_across_files(spark, lake):
    tickers = [f"T{i:03d}" for i in range(100)]
    with settings(spark, LARGE_DATA_CONF):
        report = run_signals_report(
            lake,
            make_universe(spark, *tickers),
            RUN_DATE,
            make_features(spark, *tickers),
        )
    files = read_report_files(lake.signal_reports)
    expected = tickers[71:] + tickers[:71]
    assert len(files) > 1 and all(lines[0] == SIGNALS_HEADER for lines in files)
    assert [line.split(",")[0] for lines in files for line in lines[1:]] == expected
    assert report.row_count() == 100
    assert [row.ticker for row in report.preview().collect()] == expected[:30]


def test_rerun_overwrites_only_its_run_date_and_empty_report_has_header(spark, lake):
    previous_date = day("2024-01-08")
    for run_date in (previous_date, RUN_DATE):
        run_signals_report(
            lake, make_universe(spark, "A"), run_date, make_features(spark, "A")
        )
    mtimes_before = get_file_mtimes(
        Path(lake.signal_reports.path, f"run_date={previous_date}")
    )
    run_signals_report(lake, make_universe(spark, "A"), RUN_DATE)

    assert read_report_files(lake.signal_reports) == [[SIGNALS_HEADER]]
    assert (
        get_file_mtimes(Path(lake.signal_reports.path, f"run_date={previous_date}"))
        == mtimes_before
    )
    latest = lake.signal_reports.latest()
    assert (latest.report_count, latest.run_date, latest.rows.count()) == (
        2,
        RUN_DATE,
        0,
    )


@pytest.mark.parametrize(
    ("method", "call", "survivor"), [("mark_complete", 1, "OLD"), ("move", 2, "NEW")]
)
def test_interrupted_publish_leaves_one_complete_report(
    spark, lake, method, call, survivor
):
    universe = make_universe(spark, "OLD", "NEW")
    run_signals_report(lake, universe, RUN_DATE, make_features(spark, "OLD"))
    with crash_before_call(Folder, method, call), pytest.raises(SimulatedCrash):
        run_signals_report(lake, universe, RUN_DATE, make_features(spark, "NEW"))
    assert collect_sorted_tuples(
        Lake.open(spark, lake.root).signal_reports.read(), "ticker"
    ) == [(survivor,)]


def test_archive_reads_single_file_reports(spark, lake):
    assert (
        lake.signal_reports.latest().report_count,
        lake.signal_reports.latest().run_date,
    ) == (0, None)
    run_signals_report(
        lake, make_universe(spark, "A"), RUN_DATE, make_features(spark, "A")
    )
    names = [
        "2024-01-09_signals.csv",
        "2024-01-10_signals.csv",
        "2024-01-11_signals.csv.tmp",
        "2024-02-30_signals.csv",
    ]
    for name in names:
        Path(lake.signal_reports.path, name).write_text(
            f"{SIGNALS_HEADER}\n007,2024-01-09,nan,TRUE,,1e1,no,False\n"
        )

    assert collect_sorted_tuples(lake.signal_reports.read(), "run_date", "ticker") == [
        ("2024-01-09", "A"),
        ("2024-01-10", "007"),
    ]
    latest = lake.signal_reports.latest()
    assert latest.report_count == 2
    expected = [("007", "2024-01-09", None, True, False, 10.0, False, False)]
    assert collect_sorted_tuples(latest.rows, *schemas.SIGNALS_REPORT.names) == expected


def test_health_report_warns_and_quarantines_without_failing(spark, lake, caplog):
    max_dates = {
        "AHEAD": "2024-01-09",
        "FINE": "2024-01-08",
        "LATE": "2024-01-07",
        "STUCK": "2024-01-05",
    }
    # The truncated manifest is synthetic test data.
    raw_manifests = [
        *(make_manifest(ticker, date) for ticker, date in max_dates.items()),
        {"ticker": "CUT", "body": '{"max_'},
    ]
    lake.manifests.import_texts(frame(spark, raw_manifests, schemas.MANIFEST_TEXTS))
    for _ in range(2):
        run_health_report(lake, RUN_DATE)

    assert read_report_files(lake.health_reports) == [
        [
            "ticker,max_date,days_behind,status",
            "CUT,,,no-data",
            "AHEAD,2024-01-09,-1,ok",
            "FINE,2024-01-08,0,ok",
            "STUCK,2024-01-05,3,stale",
            "LATE,2024-01-07,1,stale-1d",
        ]
    ]
    assert "1 tickers are more than one day behind" in caplog.text
    assert collect_sorted_tuples(
        lake.rejected_manifests.read(), "ticker", "raw_text"
    ) == [("CUT", '{"max_')]


def test_rebuild_writes_report_per_date_without_lookahead(spark, lake):
    universe = make_universe(spark, "A")
    out_of_range_date = day("2024-01-20")
    run_signals_report(lake, universe, out_of_range_date, make_features(spark, "A"))
    bars = frame(spark, make_bar_series("A", [1.0, 2.0], "2024-01-05"))
    rebuild_signal_reports(lake, universe, day("2024-01-05"), RUN_DATE, bars)

    assert read_report_files(lake.signal_reports, "2024-01-05") == [[SIGNALS_HEADER]]
    assert collect_sorted_tuples(lake.signal_reports.read(), "run_date", "px") == [
        ("2024-01-06", 1.0),
        ("2024-01-07", 1.0),
        ("2024-01-08", 1.0),
        ("2024-01-09", 2.0),
        ("2024-01-20", None),
    ]


@pytest.mark.parametrize("kind", ["signal_reports", "health_reports", "ingest_reports"])
def test_csv_round_trip_preserves_special_characters_and_row_order(spark, lake, kind):
    archive = getattr(lake, kind)
    tickers = sorted(
        [
            "OK.X",
            "A,B.X",
            'Q"T.X',
            '"',
            "ticker",
            " PAD ",
            "#1",
            "BACK\\",
            "TWO\nLINES",
            "Z" * 99,
        ]
    )
    with settings(spark, LARGE_DATA_CONF):
        report = with_row_number(
            frame(
                spark, [{"ticker": ticker} for ticker in tickers], archive.kind.schema
            ),
            ["ticker"],
        )
        archive.publish(report.withColumn("run_date", lit(RUN_DATE)), [RUN_DATE])
    Path(archive.path, f"2024-01-01{archive.kind.suffix}").write_text(
        "ticker\nCUT,SHORT\n"
    )
    assert [
        ticker
        for _, ticker in collect_sorted_tuples(archive.read(), "line_id", "ticker")
    ] == tickers
