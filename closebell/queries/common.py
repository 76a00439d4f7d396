"""Run date, benchmark ticker and scratch lake helper shared by the predefined queries."""

import datetime as dt

from pyspark.sql import SparkSession

from closebell.sources.lake import Lake
from closebell.workspace import new_scratch_path

RUN_DATE = dt.date(2025, 3, 10)
RUN_YEAR_START = RUN_DATE.replace(month=1, day=1)
LAST_FULL_YEAR = RUN_DATE.year - 1
BENCHMARK = "INDEX100.QALP"


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the cluster's shared directory."""
    return Lake(spark, new_scratch_path(spark, "lake"))
