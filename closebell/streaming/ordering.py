"""Order streams by id and validate that order, for jobs that keep the first row per key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from closebell.sources.files import Folder, append_parquet
from closebell.streaming.runner import BYTES_PER_BATCH, read_file_stream
from closebell.workspace import new_scratch_path


def stream_in_order(
    df: DataFrame, id_column: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream ``df`` so that ids never decrease from one micro-batch to the next.

    The file stream source orders files by modification time, so the data is copied to files
    range-partitioned by id, and their modification times are then set in that order.
    """
    folder = Folder(df.sparkSession, new_scratch_path(df.sparkSession, "ordered"))
    df.repartitionByRange(id_column).write.parquet(folder.path)
    folder.date_in_order(
        sorted(folder.names(), key=lambda name: int(name.split("-")[1]))
    )
    return read_file_stream(df.sparkSession, folder.path, df.schema, bytes_per_batch)


@dataclass(frozen=True)
class BatchIdLog:
    """A log of the ids received in each micro-batch of a stream."""

    spark: SparkSession
    path: str

    def admit(self, ids: DataFrame, batch_id: int) -> None:
        """Record a batch's ids, or raise if a new id is below an earlier batch's maximum. Redeliveries are allowed."""
        ids = ids.toDF("id")
        if Folder(self.spark, self.path).exists():
            seen_ids = (
                self.spark.read.schema("id long, batch long")
                .parquet(self.path)
                .filter(col("batch") < batch_id)
            )
            max_seen_id = seen_ids.agg(F.max("id")).first()[0]
            late_ids = ids.filter(col("id") < max_seen_id).distinct()
            min_late_id = late_ids.agg(F.min("id")).first()[0]
            if out_of_order_row := late_ids.join(
                seen_ids.filter(col("id") >= min_late_id), "id", "left_anti"
            ).first():
                raise ValueError(
                    f"the stream is out of order: {out_of_order_row.id} came after {max_seen_id}"
                )
        append_parquet(ids.write, f"{self.path}/batch={batch_id}")
