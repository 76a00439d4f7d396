"""Spark session factory with the settings the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sorted prices compress well but are expensive to process, so avoid coalescing small shuffle partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A nightly run generates several hundred classes; the default codegen cache size would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own JARs, and a per-session class loader slows down every codegen compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``.

    Results do not depend on these settings, so the jobs also work with any other session.
    """
    builder = SparkSession.builder.appName("closebell").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
