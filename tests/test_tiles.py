"""Comparisons of full-size tiles return exact results with bounded memory usage."""

import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from closebell.analytics import correlations
from closebell.operators.tiles import BLOCK_SIZE, Block
from tests.stops import SimulatedCrash

TILE_MATRIX_BYTES = 8 * BLOCK_SIZE**2


@pytest.fixture(scope="module")
def blocks():
    """Synthetic returns for tickers named by index. Tickers 300 apart have identical returns, producing ties."""
    ticker_ids = np.arange(2 * BLOCK_SIZE)
    returns = np.random.default_rng(3).normal(0, 0.01, (300, 120))[ticker_ids % 300]
    return [
        Block("X", pa.array([f"{i:04d}" for i in ids]), returns[ids])
        for ids in np.split(ticker_ids, 2)
    ]


def compare_tile(analysis, left, right) -> tuple[list[dict], int]:
    """Run ``analysis`` on one tile and return its output rows and peak memory usage in bytes."""
    with (
        mock.patch.object(correlations, "_return_series"),
        mock.patch.object(
            correlations, "map_tiles", side_effect=SimulatedCrash
        ) as mock_map_tiles,
        pytest.raises(SimulatedCrash),
    ):
        analysis(None, 2024)
    tracemalloc.start()
    try:
        batches = list(mock_map_tiles.call_args.args[1](left, right))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    return [
        row for columns in batches for row in pa.table(columns).to_pylist()
    ], peak_bytes


@pytest.mark.parametrize("other", [0, 1])
def test_correlated_peers_use_less_memory_than_full_tile_matrix(blocks, other):
    rows, peak_bytes = compare_tile(
        correlations.correlated_peers, blocks[0], blocks[other]
    )
    expected = []
    for ticker_block, peer_block in {(0, other), (other, 0)}:
        for ticker in range(ticker_block * BLOCK_SIZE, (ticker_block + 1) * BLOCK_SIZE):
            tied_peers = [
                peer
                for peer in range(ticker % 300, 2 * BLOCK_SIZE, 300)
                if peer // BLOCK_SIZE == peer_block
            ]
            expected += [(ticker, peer) for peer in tied_peers if peer != ticker][:5]
    assert sorted((int(row["ticker"]), int(row["peer"])) for row in rows) == sorted(
        expected
    )
    assert peak_bytes < TILE_MATRIX_BYTES


@pytest.mark.parametrize("other", [0, 1])
def test_cluster_edges_use_less_memory_than_full_tile_matrix(blocks, other):
    rows, peak_bytes = compare_tile(
        correlations.correlation_clusters, blocks[0], blocks[other]
    )
    expected = [
        (ticker, ticker % 300) for ticker in range(300, (other + 1) * BLOCK_SIZE)
    ]
    assert sorted((int(row["one"]), int(row["other"])) for row in rows) == expected
    assert peak_bytes < TILE_MATRIX_BYTES
