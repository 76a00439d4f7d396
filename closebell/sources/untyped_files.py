"""Read Parquet files that were written without a declared schema.

Type inference on write causes schema drift, such as integer prices in one file and floating-point volume in another.
Spark's reader rejects mixed types, so files are grouped by footer schema and each group is read and cast separately.
"""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, DecimalType, ShortType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_type

from closebell import schemas
from closebell.operators.frames import create_empty_df, union_by_name
from closebell.sources.files import Folder, repartition_for_io

NANOS_AS_LONG_CONF = "spark.sql.legacy.parquet.nanosAsLong"
LOAD_ORDER_SCHEMA = schemas.struct(modified=schemas.LONG, row=schemas.LONG)
# Spark has no unsigned integer types and reads each as the next wider signed type.
UNSIGNED_TO_SPARK_TYPE = {
    8: ShortType(),
    16: schemas.INT,
    32: schemas.LONG,
    64: DecimalType(20),
}


def read_untyped_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all Parquet files under ``path``, adding a ``load_order`` of file modification time and row index.

    Each file must contain ticker and exchange columns, as per-ticker, per-year files do. Other missing columns
    are filled with null. If any file has nanosecond timestamps, the session is configured to read them as longs.
    """
    groups = (
        _read_file_schemas(spark, path, schema.names)
        .groupBy("stored")
        .agg(collect_list("file"))
        .collect()
    )
    dfs = [
        _read_file_group(
            spark, files, pa.ipc.read_schema(pa.py_buffer(schema_bytes)), schema
        )
        for schema_bytes, files in groups
    ]
    return (
        union_by_name(dfs)
        if dfs
        else create_empty_df(
            spark, schemas.struct(schema, load_order=LOAD_ORDER_SCHEMA)
        )
    )


def _read_file_schemas(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Return each non-empty ``file`` (percent-encoded) with its Arrow schema for ``column_names`` in ``stored``."""
    uri = Folder(spark, path).uri()

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for file in batch["file"].to_pylist():
                relative_path = unquote(urlsplit(file).path).removeprefix(
                    unquote(urlsplit(uri).path).rstrip("/")
                )
                footer = pq.read_metadata(
                    base_path.rstrip("/") + relative_path, filesystem=filesystem
                )
                if footer.num_rows:
                    file_schema = _schema_from_footer(footer.schema, column_names)
                    if not {"ticker", "exchange", "date"} <= set(file_schema.names):
                        raise ValueError(
                            f"{unquote(file)} does not hold its own ticker, exchange and date"
                        )
                    yield pa.RecordBatch.from_pydict(
                        {
                            "file": [file],
                            "stored": [file_schema.serialize().to_pybytes()],
                        }
                    )

    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.parquet", recursiveFileLookup=True)
        .load(path)
    )
    file_paths = listing.select(col("_metadata.file_path").alias("file"))
    return repartition_for_io(file_paths, "file").mapInArrow(
        read_footers, "file string, stored binary"
    )


def _schema_from_footer(
    footer: pq.ParquetSchema, column_names: Sequence[str]
) -> pa.Schema:
    arrow_types = {field.name: field.type for field in footer.to_arrow_schema()}
    # Arrow reports INT96 timestamps as nanoseconds, but Spark reads them as regular timestamps.
    arrow_types |= {
        column.path: pa.timestamp("us", "UTC")
        for column in footer
        if column.physical_type == "INT96"
    }
    return pa.schema(
        [(name, arrow_types[name]) for name in column_names if name in arrow_types]
    )


def _read_file_group(
    spark: SparkSession,
    files: Sequence[str],
    file_schema: pa.Schema,
    schema: StructType,
) -> DataFrame:
    arrow_types = {
        field.name: field.type
        for field in file_schema
        if not pa.types.is_null(field.type)
    }
    if any(map(_is_nanosecond_timestamp, arrow_types.values())):
        spark.conf.set(NANOS_AS_LONG_CONF, True)
    reader = spark.read.schema(
        schemas.struct(
            **{name: _to_spark_type(kind) for name, kind in arrow_types.items()}
        )
    )
    # Spark treats every path as a glob pattern, so escape the metacharacters.
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files]
    load_order = struct(
        unix_micros("_metadata.file_modification_time"), "_metadata.row_index"
    )
    return reader.parquet(*paths, recursiveFileLookup=True).select(
        *[
            _cast_to_declared_type(arrow_types.get(field.name), field).alias(field.name)
            for field in schema
        ],
        load_order.cast(LOAD_ORDER_SCHEMA).alias("load_order"),
    )


def _is_nanosecond_timestamp(kind: pa.DataType) -> bool:
    return pa.types.is_timestamp(kind) and kind.unit == "ns"


def _to_spark_type(kind: pa.DataType) -> DataType:
    if pa.types.is_unsigned_integer(kind):
        return UNSIGNED_TO_SPARK_TYPE[kind.bit_width]
    return (
        schemas.LONG
        if _is_nanosecond_timestamp(kind)
        else from_arrow_type(kind, prefer_timestamp_ntz=True)
    )


def _cast_to_declared_type(kind: pa.DataType | None, field: StructField) -> Column:
    """Cast a column to its declared type. NaN becomes null, integer casts truncate, and timestamps keep their date."""
    if kind is None:
        return lit(None).cast(field.dataType)
    column = col(field.name)
    if pa.types.is_floating(kind):
        return when(F.abs(column) < float("inf"), column).try_cast(field.dataType)
    if _is_nanosecond_timestamp(kind):
        column = timestamp_micros(floor(column.cast("decimal(19)") / 1000).cast("long"))
    if _is_nanosecond_timestamp(kind) or (pa.types.is_timestamp(kind) and kind.tz):
        seconds = unix_seconds(from_utc_timestamp(column, kind.tz or "UTC"))
        column = date_from_unix_date(floor(seconds / 86_400).cast("int"))
    return column.cast(field.dataType)
