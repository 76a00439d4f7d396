"""Approximate nearest neighbour search over the recent price charts of all tickers.

Comparing all pairs is quadratic, so the shapes are indexed with two levels of k-means, both fitted without
sampling: regions, whose centroids are broadcast, and cells within each region, whose centroids are local to
a task. Each query probes its own region and cell first to estimate a search radius, then probes every other
region and cell whose boundary lies within a fraction of that radius. Returned distances are always exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    lit,
    pmod,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    xxhash64,
)

from closebell.operators.bars import select_positive_prices
from closebell.operators.frames import top_rows
from closebell.operators.tiles import iter_row_strips
from closebell.workspace import materialize

# The region count roughly equals the cells per region: a billion shapes need 4,000 centroids, or 2 MB.
CELL_SIZE = 64
# Probe across boundaries within this fraction of the k-th neighbour's distance. At 1, the search is exact.
SEARCH_RADIUS_FACTOR = 0.4
# Approximate limit on both the number of queries and the number of candidates a task holds.
BLOCK_SIZE = 16_384
ITERATIONS = 5
SEED = 7

MATCHES_SCHEMA = "ticker string, neighbour string, distance double"


def build_chart_shapes(bars: DataFrame, length: int = 60) -> DataFrame:
    """Return the z-scores of each ticker's last ``length`` prices as ``shape``, dropping short or constant series."""
    window = Window.partitionBy("ticker")
    px = col("px")
    recent = top_rows(
        select_positive_prices(bars), ["ticker"], [desc("date")], length
    ).withColumns(
        {
            "usable": (count(px).over(window) == length)
            & (F.max(px).over(window) > F.min(px).over(window)),
            "level": try_divide(px - avg(px).over(window), stddev_pop(px).over(window)),
        }
    )
    shape = sort_array(collect_list(struct("date", "level")))["level"]
    return recent.filter("usable").groupBy("ticker").agg(shape.alias("shape"))


def find_nearest_shapes(
    shapes: DataFrame,
    k: int = 10,
    reach: float = SEARCH_RADIUS_FACTOR,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each ticker's approximate ``k`` nearest neighbours by Euclidean distance, excluding itself."""
    shapes = materialize(shapes)
    # Duplicate shapes are interchangeable as neighbours, so only the first k + 1 need to be indexed.
    hashed = shapes.withColumn("digest", xxhash64("shape"))
    index_shapes = materialize(
        top_rows(hashed, ["digest", "shape"], ["ticker"], k + 1).select(
            "ticker", "shape"
        )
    )
    centroids = shapes.sparkSession.sparkContext.broadcast(
        _fit_region_centroids(index_shapes)
    )
    unbounded = lit(math.inf)
    candidates = _assign_cells(
        _assign_regions(index_shapes.withColumn("radius", unbounded), centroids),
        block_size,
    )

    def search(queries: DataFrame) -> DataFrame:
        return _search_regions(materialize(queries), candidates, k, reach, block_size)

    def keep_top_k(matches: DataFrame) -> DataFrame:
        return top_rows(matches, ["ticker"], ["distance", "neighbour"], k)

    in_region = materialize(
        keep_top_k(
            search(_assign_regions(shapes.withColumn("radius", unbounded), centroids))
        )
    )
    radii = in_region.filter(col("place") == k).select(
        "ticker", col("distance").alias("radius")
    )
    cross_region = search(
        _assign_regions(
            shapes.join(radii, "ticker", "left").fillna({"radius": math.inf}),
            centroids,
            reach,
        )
    )
    return keep_top_k(in_region.drop("place").unionByName(cross_region)).select(
        "ticker", "place", "neighbour", "distance"
    )


def _fit_region_centroids(shapes: DataFrame) -> np.ndarray:
    num_regions = math.ceil(math.sqrt(shapes.count() / CELL_SIZE))
    if not num_regions:
        return np.empty((0, 0))
    # Spark requires k >= 2, and its block solver fails when there are fewer than k distinct shapes.
    kmeans = KMeans(
        k=num_regions + 1,
        initMode="random",
        maxIter=ITERATIONS,
        solver="row",
        seed=SEED,
    )
    return np.array(
        kmeans.fit(
            shapes.select(array_to_vector("shape").alias("features"))
        ).clusterCenters()
    )


def _assign_regions(
    shapes: DataFrame, centroids: Broadcast, reach: float | None = None
) -> DataFrame:
    """Assign each shape to its nearest ``region`` or, given ``reach``, to all others within ``reach * radius``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, points in iter_row_strips(_shapes_to_matrix(batch)):
                rows = batch.slice(start, len(points))
                row_idx = np.arange(len(points))
                regions = _squared_distances(points, centroids.value).argmin(axis=1)
                if reach is not None:
                    margins = _boundary_distances(points, regions, centroids.value)
                    row_idx, regions = np.nonzero(
                        margins < reach * rows["radius"].to_numpy()[:, None]
                    )
                yield rows.take(row_idx).append_column("region", pa.array(regions))

    projected = shapes.select("ticker", "shape", "radius")
    return projected.mapInArrow(
        assign, "ticker string, shape array<double>, radius double, region long"
    )


def _assign_blocks(df: DataFrame, output_col: str, block_size: int) -> DataFrame:
    """Hash each region's rows into blocks of about ``block_size``, storing the block ID in ``output_col``."""
    # Small enough to broadcast: one row per region.
    counts = broadcast(
        df.groupBy("region").agg(ceil(count("*") / block_size).alias("blocks"))
    )
    return (
        df.join(counts, "region")
        .withColumn(output_col, pmod(xxhash64("ticker"), "blocks"))
        .drop("blocks")
    )


def _assign_cells(shapes: DataFrame, block_size: int) -> DataFrame:
    """Split each region into task-sized parts and assign each shape a k-means ``cell`` within its ``part``."""

    def cluster(part: pa.Table) -> pa.Table:
        part = part.sort_by("ticker")
        points = _shapes_to_matrix(part)
        centroids = points[::CELL_SIZE]
        for _ in range(ITERATIONS):
            cells = np.unique(
                _squared_distances(points, centroids).argmin(axis=1),
                return_inverse=True,
            )[1]
            centroids = _cell_centroids(points, cells)
        return part.append_column("cell", pa.array(cells))

    parts = _assign_blocks(
        materialize(shapes.drop("radius")), "part", block_size
    ).groupBy("region", "part")
    schema = "region long, ticker string, shape array<double>, part long, cell long"
    return materialize(parts.applyInArrow(cluster, schema))


def _search_regions(
    queries: DataFrame, candidates: DataFrame, k: int, reach: float, block_size: int
) -> DataFrame:
    """Find each query's top ``k`` matches in every part of its region, using one group per block and part."""
    blocks = _assign_blocks(queries, "block", block_size)
    group_keys = ["region", "part", "block"]
    query_rows = blocks.join(candidates.select("region", "part").distinct(), "region")
    candidate_rows = candidates.join(
        blocks.select("region", "block").distinct(), "region"
    )

    def search(rows: pa.Table) -> pa.Table:
        is_query = rows["cell"].is_null()
        group_queries = rows.filter(is_query)
        group_candidates = rows.filter(pc.invert(is_query))
        return _search_part(group_queries, group_candidates.sort_by("ticker"), k, reach)

    return (
        query_rows.unionByName(candidate_rows, allowMissingColumns=True)
        .groupBy(*group_keys)
        .applyInArrow(search, MATCHES_SCHEMA)
    )


def _search_part(
    queries: pa.Table, candidates: pa.Table, k: int, reach: float
) -> pa.Table:
    """Probe each query's nearest cell, then cells whose boundary is within ``reach`` times its current radius."""
    query_points = _shapes_to_matrix(queries)
    candidate_points = _shapes_to_matrix(candidates)
    cells = candidates["cell"].to_numpy()
    self_idx = (
        pc.index_in(queries["ticker"], candidates["ticker"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    best_sq_dists = np.full((len(query_points), k), np.inf)
    best_idx = np.zeros((len(query_points), k), np.int64)

    def probe_cell(probing_idx: np.ndarray, cell: int) -> None:
        members = np.flatnonzero(cells == cell)
        for _, strip in iter_row_strips(probing_idx):
            sq_dists = np.where(
                self_idx[strip, None] == members,
                np.inf,
                _squared_distances(query_points[strip], candidate_points[members]),
            )
            indices = np.hstack(
                [best_idx[strip], np.broadcast_to(members, sq_dists.shape)]
            )
            sq_dists = np.hstack([best_sq_dists[strip], sq_dists])
            order = np.argsort(sq_dists, axis=1, kind="stable")[:, :k]
            best_sq_dists[strip], best_idx[strip] = np.take_along_axis(
                sq_dists, order, 1
            ), np.take_along_axis(indices, order, 1)

    centroids = _cell_centroids(candidate_points, cells)
    nearest_cell = _squared_distances(query_points, centroids).argmin(axis=1)
    for cell in range(len(centroids)):
        probe_cell(np.flatnonzero(nearest_cell == cell), cell)
    margins = _boundary_distances(query_points, nearest_cell, centroids)
    radius = queries["radius"].to_numpy()
    for cell in range(len(centroids)):
        probe_cell(
            np.flatnonzero(
                margins[:, cell]
                < reach * np.minimum(radius, np.sqrt(best_sq_dists[:, -1]))
            ),
            cell,
        )

    query_idx = np.nonzero(best_sq_dists < np.inf)[0]
    match_idx = best_idx[best_sq_dists < np.inf]
    pairs = {
        "ticker": queries["ticker"].take(query_idx),
        "neighbour": candidates["ticker"].take(match_idx),
    }
    return pa.table(
        pairs
        | {
            "distance": np.linalg.norm(
                query_points[query_idx] - candidate_points[match_idx], axis=1
            )
        }
    )


def _boundary_distances(
    points: np.ndarray, labels: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return each point's distance to the boundary between its cluster and every other, or infinity for its own."""
    rows = np.arange(len(points))
    sq_dists = _squared_distances(points, centroids)
    centroid_dists = np.sqrt(_squared_distances(centroids[labels], centroids))
    margins = (sq_dists - sq_dists[rows, labels, None]) / (
        2 * centroid_dists + np.finfo(float).eps
    )
    margins[rows, labels] = np.inf
    return margins


def _cell_centroids(points: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (
        np.column_stack([np.bincount(cells, axis) for axis in points.T])
        / np.bincount(cells)[:, None]
    )


def _squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        + (targets**2).sum(axis=1)
        - 2 * points @ targets.T,
        0,
    )


def _shapes_to_matrix(shapes: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(shapes["shape"])).reshape(shapes.num_rows, -1)
