"""Tests for archiving tickers that are no longer in the universe. The corrupt manifest is synthetic."""

from pathlib import Path

import pytest

from closebell import schemas
from closebell.plans.retirement import retire_tickers
from closebell.sources.files import Folder
from closebell.sources.lake import Lake
from closebell.sources.lake_table import (
    PARTITION_BY_TICKER,
    PARTITION_BY_YEAR,
    LakeTable,
)
from closebell.sources.revisions import VersionedTable
from tests.builders import (
    make_bar,
    get_file_mtimes,
    frame,
    make_manifest,
    collect_sorted_tuples,
    make_universe,
)
from tests.stops import SimulatedCrash, crash_before_call

BARS = [
    make_bar("GONE", "2023-05-02", 1.0),
    make_bar("GONE", "2024-01-02", 2.0),
    make_bar("STAYS", "2024-01-02", 3.0),
]
EXPECTED_AFTER_RETIREMENT = [
    ("GONE", True, 0, 2, 0, 1, "archive"),
    ("STAYS", False, 2, 0, 0, 0, "live"),
]


def make_lakes(spark, base_dir: Path, layout=PARTITION_BY_YEAR) -> tuple[Lake, Lake]:
    live = Lake(spark, str(base_dir / "live"), layout)
    live.import_tables(
        frame(spark, [*BARS, make_bar("STAYS", "2025-01-02", 4.0)]),
        frame(spark, BARS[:1], schemas.FEATURES),
    )
    Path(live.manifests.files_path).mkdir(parents=True)
    Path(live.manifests.files_path, "GONE.json").write_text('{"max_')
    Path(live.manifests.files_path, "STAYS.json").write_text(
        make_manifest("STAYS", "2020-01-02")["body"]
    )
    return live, Lake(spark, str(base_dir / "archive"))


def run_retirement(
    spark, live: Lake, archive: Lake, *active_tickers: str
) -> list[tuple]:
    summary_df = retire_tickers(
        Lake.open(spark, live.root),
        Lake.open(spark, archive.root),
        make_universe(spark, *active_tickers),
    )
    return collect_sorted_tuples(summary_df, *summary_df.columns)


@pytest.mark.parametrize("layout", [PARTITION_BY_YEAR, PARTITION_BY_TICKER])
def test_archives_only_tickers_missing_from_universe(spark, tmp_path, layout):
    live, archive = make_lakes(spark, tmp_path, layout)
    unaffected_mtimes = {
        name: mtime
        for name, mtime in get_file_mtimes(live.bars.path).items()
        if "year=2025" in name
    }
    assert run_retirement(spark, live, archive, "STAYS") == EXPECTED_AFTER_RETIREMENT
    assert collect_sorted_tuples(archive.bars.read(), "close") == [(1.0,), (2.0,)]
    assert collect_sorted_tuples(archive.manifests.read(), "ticker", "body") == [
        ("GONE", '{"max_')
    ]
    assert list(get_file_mtimes(live.manifests.files_path)) == ["STAYS.json"]
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items() <= get_file_mtimes(live.bars.path).items()
    )

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    assert (
        run_retirement(spark, live, archive, "STAYS")
        == run_retirement(spark, live, archive)
        == EXPECTED_AFTER_RETIREMENT
    )
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun


def test_retirement_resumes_after_crashes(spark, tmp_path):
    live, archive = make_lakes(spark, tmp_path)
    with crash_before_call(LakeTable, "remove_tickers"), crash_before_call(
        VersionedTable, "remove"
    ), pytest.raises(SimulatedCrash):
        run_retirement(spark, live, archive, "STAYS")
    with crash_before_call(Folder, "move", call=2), pytest.raises(SimulatedCrash):
        run_retirement(spark, live, archive, "STAYS")
    assert run_retirement(spark, live, archive, "STAYS") == EXPECTED_AFTER_RETIREMENT


def test_rejects_same_lake_as_source_and_archive(spark, lake):
    with pytest.raises(ValueError, match="another lake"):
        run_retirement(spark, lake, Lake(spark, f"file://{lake.root}/"), "STAYS")
