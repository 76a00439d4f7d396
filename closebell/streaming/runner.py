"""Shared utilities for streaming jobs: file sources, deduplication and query startup."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from closebell.sources.revisions import VersionedTable

# Process a backlog in micro-batches of this size, so that a failure replays only one batch.
BYTES_PER_BATCH = 64 * 2**30
# Number of rows a task buffers at a time for deduplication.
DEDUP_BUFFER_ROWS = 500_000

# State grows with the number of tickers or responses, so store it off-heap and use changelog checkpointing.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first. Each batch reads at least one file, regardless of age."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
    return reader.option("recursiveFileLookup", True).parquet(path)


def deduplicate_within_partitions(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Deduplicate within each partition, keeping the first row per key as ordered by ``order_by``.

    Stateful operators shuffle every input row, so running this first reduces skew from hot keys.
    Deduplication is best-effort: the operator must still handle the few remaining duplicates.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            buffered_rows = len(first_batch)
            while (
                buffered_rows < DEDUP_BUFFER_ROWS
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
                buffered_rows += len(batch)
            table = pa.Table.from_batches(buffer).combine_chunks()
            buffer.clear()
            table = table.sort_by(order_by)
            indexed = table.append_column("_row", pa.array(np.arange(table.num_rows)))
            first_indices = indexed.group_by(list(keys), use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield from table.take(first_indices["_row_min"]).to_batches(
                max_chunksize=len(first_batch)
            )

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_across_partitions(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Deduplicate before and after repartitioning by key, which distributes a hot ticker's rows by date."""
    repartitioned_df = deduplicate_within_partitions(df, keys, order_by).repartition(
        *keys
    )
    return deduplicate_within_partitions(repartitioned_df, keys, order_by)


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start ``writer`` with the trigger interval ``every``, or with an available-now trigger if it is unset.

    Uses the RocksDB state store unless the session configures another provider.
    """
    conf = SparkSession.active().conf
    for name, value in STATE_STORE_CONF.items():
        if conf.get(name, None) is None:
            conf.set(name, value)
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_path).start()


def start_upserts(
    changes: DataFrame, table: VersionedTable, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Upsert each micro-batch's changed rows into ``table``, skipping replayed batches."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # Spark commits a batch's state only once its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()

    return start(
        changes.writeStream.outputMode("update").foreachBatch(upsert_batch),
        checkpoint_path,
        every,
    )
