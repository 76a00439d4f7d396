"""Cluster similar tickers into segments with k-means, so that thresholds can be set per segment."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    median,
    stddev_pop,
)

from closebell.models.parameters import load_parameters, save_parameters
from closebell.operators.bars import compute_daily_returns_for_year
from closebell.operators.series import sum_columns
from closebell.workspace import materialize

FEATURE_NAMES = ("typical_move", "up_share", "log_volume")
# A feature whose standard deviation across tickers is below this varies only by rounding error.
MIN_STDDEV = 1e-12
# Accept a fit once the within-cluster variance is at most this fraction of the total variance.
MAX_UNEXPLAINED_VARIANCE_RATIO = 0.5
SEEDS = range(7, 12)


def build_ticker_profiles(
    bars: DataFrame, year: int, min_returns: int = 60
) -> DataFrame:
    """Compute the three clustering features for each ticker with at least ``min_returns`` returns in ``year``."""
    daily_return = col("daily_return")
    profiles = (
        compute_daily_returns_for_year(bars, year, "volume")
        .groupBy("ticker")
        .agg(
            count("*").alias("returns"),
            median(F.abs(daily_return)).alias("typical_move"),
            avg((daily_return > 0).cast("double")).alias("up_share"),
            avg(log1p(greatest("volume", lit(0)))).alias("log_volume"),
        )
    )
    return profiles.filter(col("returns") >= min_returns).drop("returns")


def train(profiles: DataFrame, model_path: str, num_segments: int = 6) -> None:
    """Fit k-means and save each feature's mean and standard deviation, and the centroids in standardised units.

    Segments are numbered from least to most volatile.
    """
    moments = profiles.agg(
        *[array(avg(name), stddev_pop(name)).alias(name) for name in FEATURE_NAMES]
    )
    scaling = moments.first().asDict()
    centroids = []
    if not profiles.isEmpty():
        points = profiles.select(
            array_to_vector(array(*_standardise_features(scaling))).alias("features")
        )
        num_varying_features = sum(
            stddev > MIN_STDDEV for _, stddev in scaling.values()
        )
        centroids = sorted(
            centroid.tolist()
            for centroid in _fit_kmeans(
                points, num_segments, num_varying_features
            ).clusterCenters()
        )
    save_parameters(
        profiles.sparkSession, model_path, {"scaling": scaling, "centres": centroids}
    )


def place(profiles: DataFrame, model_path: str) -> DataFrame:
    """Assign each ticker to the ``segment`` with the nearest saved centroid, including tickers unseen in training."""
    model = load_parameters(profiles.sparkSession, model_path)
    features = _standardise_features(model["scaling"])
    distances = array(
        *[
            sum_columns(
                (feature - mean) ** 2
                for feature, mean in zip(features, centroid, strict=True)
            )
            for centroid in model["centres"]
        ]
    )
    nearest_segment = array_position("distances", array_min("distances")) - 1
    with_distances = profiles.withColumn("distances", distances.cast("array<double>"))
    return with_distances.withColumn("segment", nearest_segment.cast("int")).drop(
        "distances"
    )


def _fit_kmeans(
    points: DataFrame, num_segments: int, total_variance: float
) -> KMeansModel:
    """Fit k-means, restarting with the next seed after a poor local optimum, and return the lowest-cost model."""
    models = []
    for seed in SEEDS:
        # The block solver fails if there are fewer distinct profiles than segments.
        model = KMeans(
            k=num_segments, maxIter=200, tol=0.005, solver="row", seed=seed
        ).fit(points)
        models.append(model)
        if (
            model.summary.trainingCost
            <= MAX_UNEXPLAINED_VARIANCE_RATIO * total_variance * points.count()
        ):
            break
    return min(models, key=lambda candidate: candidate.summary.trainingCost)


def _standardise_features(scaling: dict[str, list[float | None]]) -> list[Column]:
    return [
        (col(name) - mean) / stddev if (stddev or 0) > MIN_STDDEV else lit(0.0)
        for name, (mean, stddev) in scaling.items()
    ]


def run_ticker_segments(bars: DataFrame, year: int, model_path: str) -> DataFrame:
    """Train and save the segmentation model for ``year``, then assign that year's tickers to segments."""
    profiles = materialize(build_ticker_profiles(bars, year))
    train(profiles, model_path)
    return place(profiles, model_path)
