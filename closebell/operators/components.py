"""Distributed connected components.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It converges in few iterations even for long chains,
and the number of edges never grows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from closebell.workspace import materialize

NUM_SALT_BUCKETS = 256


def find_connected_components(
    edges: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Map each connected ``node`` to its component's minimum node, ``root``. Roots have no row of their own.

    ``edges`` has the same columns, with ``root < node``. Each ``within`` group is a separate graph.
    """
    edges = materialize(edges.select(*within, "node", "root").distinct())
    while not _has_converged(edges, within):
        edges = materialize(
            _small_star(materialize(_large_star(edges, within)), within)
        )
    return edges


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join to ``lookup_df``, which must be unique on ``keys``, with salting to handle key skew.

    Rows are salted by a hash of ``spread_by``, and each lookup row is replicated to the salt buckets its key uses.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(NUM_SALT_BUCKETS)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def _find_min_neighbours(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    return edges.groupBy(*within, "node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    min_neighbours = _find_min_neighbours(edges, within).withColumnRenamed(
        "node", "root"
    )
    joined = salted_left_join(
        edges, min_neighbours, [*within, "root"], spread_by="node"
    )
    return joined.select(*within, "node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = salted_left_join(
        edges, _find_min_neighbours(edges, within), [*within, "node"], spread_by="root"
    )
    larger_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(
        *within, larger_node.alias("node"), col("least").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame, within: Sequence[str]) -> bool:
    """Return whether every component is a star, i.e. each non-root node appears in exactly one edge."""
    endpoints = edges.select(
        *within, posexplode(array("root", "node")).alias("has_root", "name")
    )
    degrees = endpoints.groupBy(*within, "name").agg(
        F.max("has_root").alias("has_root"), count("*").alias("edges")
    )
    return degrees.filter((col("has_root") == 1) & (col("edges") > 1)).isEmpty()
