"""Tests for lake tables and versioned tables: partition layout, idempotency and crash recovery."""

import os
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from closebell import schemas
from closebell.operators import date_sets
from closebell.sources.files import Folder
from closebell.sources.lake import Lake
from closebell.sources.lake_table import (
    PARTITION_BY_TICKER,
    PARTITION_BY_YEAR,
    LakeTable,
)
from closebell.sources.revisions import VersionedTable
from closebell.workspace import run_concurrently
from tests.builders import (
    make_bar,
    get_file_mtimes,
    frame,
    make_bar_series,
    collect_sorted_tuples,
    make_universe,
    write_table,
)
from tests.stops import SimulatedCrash, crash_before_call

STORED_BARS = [
    make_bar("A", "2023-05-02", 1.0),
    make_bar("A", "2024-05-02", 2.0),
    make_bar("B", "2024-05-02", 3.0, "Y"),
]


def read_table_rows(table):
    return collect_sorted_tuples(table.read(), "ticker", "date", "close")


def test_missing_table_reads_as_empty_and_corrupt_table_raises(spark, lake):
    assert read_table_rows(lake.bars) == []
    corrupt_file = Path(lake.bars.path, "exchange=X", "year=2024", "part-0.parquet")
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("deliberately not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        lake.bars.insert_missing(frame(spark, STORED_BARS))
    assert list(get_file_mtimes(lake.bars.path)) == [
        "exchange=X/year=2024/part-0.parquet"
    ]


def test_new_lake_manifests_support_concurrent_reads(spark, lake):
    for _ in range(5):
        manifests = lake.manifests.read()
        assert (
            run_concurrently(
                spark, *[manifests.select("body").collect for _ in range(8)]
            )
            == [[]] * 8
        )


def test_files_are_partitioned_by_exchange_and_year_and_sorted(spark, lake):
    rows = make_bar_series("B", [1.0] * 30, "2023-12-11") + make_bar_series(
        "A", [1.0] * 30, "2023-12-11"
    )
    rows.append(make_bar("C", "2024-01-01", 1.0, "Y"))
    lake.bars.create(frame(spark, rows[::-2]))
    lake.bars.insert_missing(frame(spark, rows[::-1]))

    files = get_file_mtimes(lake.bars.path)
    partitions = {str(Path(name).parent) for name in files}
    assert partitions == {
        "exchange=X/year=2023",
        "exchange=X/year=2024",
        "exchange=Y/year=2024",
    }
    for name in files:
        keys = [
            (row["ticker"], row["date"])
            for row in pq.read_table(Path(lake.bars.path, name)).to_pylist()
        ]
        assert keys == sorted(keys)
    assert lake.bars.read().count() == len(rows)


def test_insert_missing_preserves_existing_rows_and_is_idempotent(spark, lake):
    lake.bars.create(frame(spark, STORED_BARS))
    mtimes_before = get_file_mtimes(lake.bars.path)
    batch = frame(
        spark, [make_bar("B", "2024-05-02", 9.0, "X"), make_bar("A", "2024-05-03", 4.0)]
    )
    lake.bars.insert_missing(batch, [2024])
    mtimes_after = get_file_mtimes(lake.bars.path)
    lake.bars.insert_missing(batch, [2024])

    assert [close for _, _, close in read_table_rows(lake.bars)] == [1, 2, 4, 3]
    assert mtimes_before.items() < mtimes_after.items()
    assert [
        str(Path(name).parent) for name in mtimes_after.keys() - mtimes_before.keys()
    ] == ["exchange=X/year=2024"]
    assert get_file_mtimes(lake.bars.path) == mtimes_after


def test_orphaned_files_from_killed_job_are_not_committed_by_next_job(spark, lake):
    # A completed task's output is staged in this directory until its job commits.
    task_dir = Path(
        lake.bars.path, "_temporary", "0", "task_202501010000000_0001_m_000000"
    )
    write_table(
        task_dir / "exchange=X" / "year=2023" / "part-0.parquet",
        STORED_BARS[:1],
        schemas.BARS,
    )
    lake.bars.insert_missing(frame(spark, STORED_BARS))
    assert [close for _, _, close in read_table_rows(lake.bars)] == [1, 2, 3]


def test_ticker_partitioned_lake_preserves_layout_and_partition_values(spark, lake):
    existing_file = Path(
        lake.bars.path, "exchange=01", "ticker=007", "year=2024", "part-000.parquet"
    )
    write_table(existing_file, [make_bar("007", "2024-05-02", 1.0, "01")], schemas.BARS)
    lake.bars.insert_missing(
        frame(
            spark,
            [
                make_bar(ticker, "2024-05-02", 2.0, "01")
                for ticker in ("007", "1e3", "A&B/C")
            ],
        )
    )
    assert lake.bars.layout() == PARTITION_BY_TICKER
    expected = [("01", "007", 1.0), ("01", "1e3", 2.0), ("01", "A&B/C", 2.0)]
    assert (
        collect_sorted_tuples(lake.bars.read(), "exchange", "ticker", "close")
        == expected
    )


@pytest.mark.parametrize("layout", [PARTITION_BY_YEAR, PARTITION_BY_TICKER])
def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, layout):
    table = Lake(spark, str(tmp_path), layout).bars
    table.create(
        frame(
            spark,
            [
                *STORED_BARS,
                make_bar("A", "2024-05-03", 4.0),
                make_bar("C", "2024-05-03", 5.0),
            ],
        )
    )
    mtimes_before = get_file_mtimes(table.path)
    table.upsert(frame(spark, [make_bar("A", "2024-05-02", 9.0)]))

    assert [close for _, _, close in read_table_rows(table)] == [1, 9, 4, 3, 5]
    changed_partitions = {
        str(Path(name).parent)
        for name, _ in mtimes_before.items() ^ get_file_mtimes(table.path).items()
    }
    assert changed_partitions == {
        (
            "exchange=X/year=2024"
            if layout == PARTITION_BY_YEAR
            else "exchange=X/ticker=A/year=2024"
        )
    }


def test_upsert_can_move_last_row_of_partition_to_another_exchange(spark, lake):
    lake.bars.create(frame(spark, STORED_BARS))
    lake.bars.upsert(frame(spark, [make_bar("B", "2024-05-02", 9.0, "Z")]))
    assert collect_sorted_tuples(
        lake.bars.read().filter("ticker = 'B'"), "exchange", "close"
    ) == [("Z", 9.0)]


def test_upserts_and_deletes_preserve_unaffected_files_in_partition(spark, lake):
    files_by_batch = {}
    for tickers in ("AB", "CD", "EF"):
        mtimes_before = get_file_mtimes(lake.bars.path).items()
        lake.bars.append(
            frame(spark, [make_bar(ticker, "2024-05-02", 1.0) for ticker in tickers])
        )
        files_by_batch[tickers] = (
            get_file_mtimes(lake.bars.path).items() - mtimes_before
        )

    def get_unchanged_batches() -> list[str]:
        return [
            tickers
            for tickers, files in files_by_batch.items()
            if files <= get_file_mtimes(lake.bars.path).items()
        ]

    lake.bars.upsert(
        frame(
            spark, [make_bar("A", "2024-05-02", 2.0), make_bar("C", "2024-05-03", 3.0)]
        )
    )
    assert get_unchanged_batches() == ["CD", "EF"]
    lake.bars.remove_tickers(make_universe(spark, "E"))
    assert get_unchanged_batches() == ["CD"]
    assert collect_sorted_tuples(lake.bars.read(), "ticker", "close") == [
        ("A", 2),
        ("B", 1),
        ("C", 1),
        ("C", 3),
        ("D", 1),
        ("F", 1),
    ]


def test_upsert_finds_files_whose_paths_need_escaping(spark, tmp_path):
    table = Lake(spark, str(tmp_path / "my lake"), PARTITION_BY_TICKER).bars
    tickers = ["50%25", "A B+C", "A&B/C"]
    table.create(
        frame(spark, [make_bar(ticker, "2024-05-02", 1.0, "") for ticker in tickers])
    )
    table.upsert(
        frame(spark, [make_bar(ticker, "2024-05-02", 2.0, "") for ticker in tickers])
    )
    assert collect_sorted_tuples(table.read(), "ticker", "close") == [
        (ticker, 2.0) for ticker in tickers
    ]


def crash_after_renames(count: int):
    original_move_files = Folder.move_files

    def move_then_crash(folder, moves):
        original_move_files(folder, moves.orderBy("source").limit(count))
        raise SimulatedCrash

    return mock.patch.object(Folder, "move_files", move_then_crash)


@pytest.mark.parametrize("renames", [None, *range(5)])
def test_interrupted_upsert_is_atomic(spark, lake, renames):
    lake.bars.create(frame(spark, [*STORED_BARS, make_bar("C", "2024-05-02", 4.0)]))
    updates_df = frame(
        spark, [make_bar("A", "2024-05-02", 8.0), make_bar("B", "2024-05-02", 9.0, "Y")]
    )
    committed = renames is not None
    with (
        crash_after_renames(renames)
        if committed
        else crash_before_call(Folder, "mark_complete")
    ), pytest.raises(SimulatedCrash):
        lake.bars.upsert(updates_df)
    if committed:
        with pytest.raises(RuntimeError, match="middle of an upsert"):
            lake.bars.read()
    closes = [
        close for _, _, close in read_table_rows(Lake.open(spark, lake.root).bars)
    ]
    assert closes == ([1, 8, 9, 4] if committed else [1, 2, 3, 4])


@pytest.fixture
def revised(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), schemas.BARS, ["ticker"], fold_after=2)


def test_read_returns_latest_revision_per_key_after_compaction(spark, revised):
    for close, ticker in enumerate("ABACA"):
        revised.upsert(frame(spark, [make_bar(ticker, "2024-01-02", close)]))
    assert collect_sorted_tuples(revised.read(), "ticker", "close") == [
        ("A", 4),
        ("B", 1),
        ("C", 3),
    ]
    assert len({Path(name).parent for name in revised.read().inputFiles()}) <= 2


def test_uncommitted_revision_is_invisible_and_replayed_revision_is_skipped(
    spark, revised
):
    with crash_before_call(Folder, "mark_complete"), pytest.raises(SimulatedCrash):
        revised.upsert(frame(spark, [make_bar("A", "2024-01-02", 1.0)]), 0)
    assert revised.read().isEmpty()
    assert revised.upsert(frame(spark, [make_bar("A", "2024-01-02", 2.0)]), 0)
    assert not revised.upsert(frame(spark, [make_bar("A", "2024-01-02", 3.0)]), 0)
    assert collect_sorted_tuples(revised.read(), "close") == [(2.0,)]


def test_load_order_sorts_by_mtime_path_and_row_index_using_only_integers(lake):
    assert lake.bars.read_in_load_order().isEmpty()
    for name, mtime, closes in [
        ("c", 1, [1.0, 2.0]),
        ("a", 2, [3.0, 4.0]),
        ("b c", 2, [5.0]),
    ]:
        path = Path(lake.bars.path, "exchange=X", "year=2024", f"{name}.parquet")
        write_table(
            path, [make_bar("A", "2024-05-02", close) for close in closes], schemas.BARS
        )
        os.utime(path, (mtime, mtime))
    rows = lake.bars.read_in_load_order().orderBy("load_order").collect()
    assert [row.close for row in rows] == [1, 2, 3, 4, 5]
    assert all(isinstance(field, int) for row in rows for field in row.load_order)


def test_upsert_shuffles_only_affected_months(spark, lake):
    lake.bars.create(
        frame(
            spark, make_bar_series("A", [1.0] * 200) + make_bar_series("B", [1.0] * 200)
        )
    )
    expected = [
        (*key, 9.0 if key == ["A", "2024-05-02"] else close)
        for *key, close in read_table_rows(lake.bars)
    ]
    with mock.patch.object(
        LakeTable, "_clustered", autospec=True, side_effect=LakeTable._clustered
    ) as clustered_spy:
        with crash_before_call(Folder, "mark_complete"), pytest.raises(SimulatedCrash):
            lake.bars.upsert(frame(spark, [make_bar("A", "2024-05-02", 9.0)]))
        assert clustered_spy.call_args.args[1].count() == 23
    lake.bars.upsert(frame(spark, [make_bar("A", "2024-05-02", 9.0)]))
    assert read_table_rows(lake.bars) == expected


def test_undersized_join_prefilter_preserves_all_rows_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(date_sets, "SIEVE_WORDS", 2)
    rows = [make_bar(f"T{i}", "2024-05-02", float(i)) for i in range(400)]
    candidates, non_candidates = (
        collect_sorted_tuples(df, "close")
        for df in date_sets.split_join_candidates(
            frame(spark, rows), frame(spark, rows[:200])
        )
    )
    assert sorted(candidates + non_candidates) == [(i,) for i in range(400)]
    assert min(non_candidates) >= (200,)
