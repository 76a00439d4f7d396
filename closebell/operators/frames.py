"""Generic DataFrame helpers for schema conformance, unions, partitioning and top-N rows per key."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, spark_partition_id
from pyspark.sql.types import DoubleType, StructField, StructType

PARTITIONS_PER_MERGE = 256
ROWS_PER_TASK = 1_000_000


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name. Missing columns and NaN values become null."""
    existing_cols = set(rows.columns)

    def build_cast_expr(field: StructField) -> str:
        source = f"`{field.name}`" if field.name in existing_cols else "NULL"
        cast_expr = f"CAST({source} AS {field.dataType.simpleString()})"
        return (
            f"nanvl({cast_expr}, NULL)"
            if isinstance(field.dataType, DoubleType)
            else cast_expr
        )

    return rows.selectExpr(
        *[f"{build_cast_expr(field)} AS `{field.name}`" for field in schema.fields]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from joins and unions."""
    return conform_to_schema(spark.range(0), schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half the cores, ahead of expensive per-row work.

    Highly compressed text yields few splits. Large inputs already have enough and are not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if 2 * rows.rdd.getNumPartitions() <= num_cores
        else rows
    )


def estimate_task_count(rows: DataFrame) -> int:
    """Return the number of tasks needed to stay within ``ROWS_PER_TASK``. ``rows`` should be cheap to count.

    Spark sizes tasks by compressed bytes, a poor estimate for transformations that make rows much wider.
    """
    return max(math.ceil(rows.count() / ROWS_PER_TASK), 1)


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once. Spark would otherwise inline it into each downstream filter that uses it."""
    return rows.withColumn(name, explode(array(expr)))


def with_merge_group(rows: DataFrame) -> DataFrame:
    """Add a ``merge_group`` ID shared by a fixed number of partitions, for tree aggregation.

    Large partial results are merged within each group first, so no task has to read one from every partition.
    """
    return rows.withColumn(
        "merge_group", floor(spark_partition_id() / PARTITIONS_PER_MERGE)
    )


def top_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with a 1-based rank in ``place``.

    Spark applies the limit within each input partition before the shuffle, so even a heavily
    skewed key shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. ``dropDuplicates`` would keep an arbitrary row."""
    return top_rows(rows, keys, order, 1).drop("place")
