"""Tests for the helpers shared by the text operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lpad

from closebell.llm.arrays import merge_ranges, rolling_hashes
from closebell.llm.columns import BATCH_BYTES, with_computed_columns
from tests.llm.brute_force import find_consecutive_runs


@given(st.binary(max_size=80), st.integers(1, 40))
def test_rolling_hash_depends_only_on_window_bytes(text, width):
    data = np.frombuffer(text, np.uint8)
    expected = [
        rolling_hashes(data[start : start + width], width)[0]
        for start in range(len(data) - width + 1)
    ]
    assert rolling_hashes(data, width).tolist() == expected


@given(st.lists(st.tuples(st.integers(0, 50), st.integers(1, 6))))
def test_merge_ranges_preserves_covered_positions(ranges):
    starts, sizes = np.array(ranges, np.int64).reshape(-1, 2).T
    covered = {pos for start, size in ranges for pos in range(start, start + size)}
    assert tuple(zip(*merge_ranges(starts, starts + sizes))) == find_consecutive_runs(
        covered
    )


def test_udf_receives_bounded_batches_and_is_evaluated_once_when_filtered(
    spark, capsys
):
    def get_batch_sizes(batches: Iterator[pa.Array]) -> Iterator[list]:
        return ([[batch.nbytes] * len(batch)] for batch in batches)

    input_df = spark.range(2000, numPartitions=1).select(
        lpad("id", 10_000, "x").alias("text")
    )
    result_df = with_computed_columns(
        input_df, col("text"), get_batch_sizes, "size long"
    ).filter("size > 0")
    assert result_df.agg(F.max("size")).first()[0] < 1.1 * BATCH_BYTES
    result_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
