"""Helpers for passing text to Python in size-limited Arrow batches and adding the results as columns."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from closebell.operators.frames import with_column_evaluated_once

SPANS_TYPE = "array<struct<start: long, end: long>>"

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20

BatchFunction = Callable[[Iterator[pa.Array]], Iterator[Sequence[Sequence]]]


def to_valid_text(column: str = "text") -> Column:
    """Cast to a string Python can decode: null becomes empty, and invalid UTF-8 becomes the replacement character."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def to_utf8_bytes(column: str = "text") -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batch size in bytes, unless the session already sets a limit.

    Spark's default suits short rows. Tokens and match offsets use many times the memory of their source text.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE from coalescing small, CPU-heavy partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_computed_columns(
    df: DataFrame, input_col: Column, compute: BatchFunction, schema_ddl: str
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, replacing existing columns with the same names.

    ``compute`` receives a task's batches of ``input_col`` and, for each batch, yields one sequence per new column.
    The other columns never leave the JVM.
    """
    limit_arrow_batch_bytes(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def compute_structs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    struct_name = unique_column_name(df, "computed")
    computed_df = with_column_evaluated_once(
        df, struct_name, arrow_udf(compute_structs, schema)(input_col)
    )
    return (
        computed_df.drop(*schema.names)
        .select("*", f"{struct_name}.*")
        .drop(struct_name)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
