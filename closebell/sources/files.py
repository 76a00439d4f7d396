"""Directory operations on any file system supported by Spark."""

import re
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from posixpath import dirname
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index

# Spark skips names that start with an underscore, so none of these is ever read as data.
COMPLETE_MARKER = "_COMPLETE"
PENDING_DIR = "_pending"
REPLACED_DIR = "_replaced"

MOVES_SCHEMA = "source string, target string"


class Folder:
    """A directory that may not exist yet. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI that executors can use to open this directory with PyArrow."""
        return re.sub(
            "^s3[an]:",
            "s3:",
            self._files.makeQualified(self._at()).toUri().toASCIIString(),
        )

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names(self, subdir: str = "", limit: int | None = None) -> list[str]:
        """Return the sorted names of non-hidden entries in ``subdir``. ``limit`` selects an arbitrary subset."""
        if not self.exists(subdir):
            return []
        entry_names = []
        entries = self._files.listStatusIterator(self._at(subdir))
        while len(entry_names) != limit and entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                entry_names.append(name)
        return sorted(entry_names)

    def write_text(self, name: str, text: str) -> None:
        with closing(self._files.create(self._at(name))) as stream:
            stream.write(text.encode())

    def mark_complete(self, name: str) -> None:
        self.write_text(f"{name}/{COMPLETE_MARKER}", "")

    def is_complete(self, name: str) -> bool:
        return self.exists(f"{name}/{COMPLETE_MARKER}")

    def date_in_order(self, names: Sequence[str]) -> None:
        """Set ascending file modification times, one second apart and ending just before the current time."""
        for mtime_seconds, name in enumerate(names, int(time.time()) - len(names)):
            self._files.setTimes(self._at(name), mtime_seconds * 1000, -1)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        self._files.mkdirs(self._at(dirname(target)))
        if self.exists(target) or not self._files.rename(
            self._at(source), self._at(target)
        ):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def move_files(self, moves: DataFrame) -> None:
        """Rename each percent-encoded ``source`` to its ``target`` on the executors, skipping completed moves."""
        uri = self.uri()

        def apply_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base_path = FileSystem.from_uri(uri)
            for batch in batches:
                for row in batch.to_pylist():
                    source, target = (
                        f"{base_path}/{unquote(row[column])}"
                        for column in ("source", "target")
                    )
                    fs.create_dir(dirname(target))
                    try:
                        fs.move(source, target)
                    except OSError:
                        if file_exists(fs, source) or not file_exists(fs, target):
                            raise
                yield batch

        run_noop_write(
            repartition_for_io(moves, "source").mapInArrow(apply_moves, MOVES_SCHEMA)
        )


def repartition_for_io(df: DataFrame, column: str) -> DataFrame:
    """Repartition by ``column`` across all cores. Each row costs a storage request, so even small inputs benefit."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, column)


def run_noop_write(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def file_exists(fs: FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type != FileType.NotFound


def append_parquet(writer: DataFrameWriter, path: str) -> None:
    """Append Parquet files to a directory that may contain uncommitted output from a killed job.

    Hadoop commits everything in the job attempt directory, which all jobs share by default.
    A unique attempt ID prevents this job from committing the killed job's rows along with their replacements.
    """
    attempt_id = uuid.uuid4().int % 2**31
    writer.option("mapreduce.job.application.attempt.id", attempt_id).mode(
        "append"
    ).parquet(path)


def replace_partitions(table_dir: Folder, write_fn: Callable[[str], None]) -> None:
    """Replace partitions of ``table_dir`` with those that ``write_fn`` writes to the staging path it is given.

    Spark's overwrite modes delete the old files before the new ones are in place, so a failure in
    between loses data. Instead, new partitions are staged and then swapped in by renames, which
    ``commit_pending_replacements`` can resume at any point. Old partitions are archived under ``_replaced``.
    """
    staging_dir = f"{PENDING_DIR}/{uuid.uuid4().hex}"
    commit_pending_replacements(table_dir)
    write_fn(f"{table_dir.path}/{staging_dir}/new")
    table_dir.mark_complete(staging_dir)
    commit_pending_replacements(table_dir)


def replace_files(
    table_dir: Folder, old_files: DataFrame, write_fn: Callable[[str], None]
) -> None:
    """Replace ``old_files`` with the files that ``write_fn`` writes to the staging path it is given.

    The ``name`` column of ``old_files`` holds percent-encoded paths relative to ``table_dir``. This is
    crash-safe like ``replace_partitions``, but scales to any number of files: the renames are recorded in
    a table and run on the executors.
    """
    staging_dir = f"{PENDING_DIR}/{uuid.uuid4().hex}"
    name_col = col("name")
    new_prefix = f"{staging_dir}/new/"
    old_prefix = f"{staging_dir}/old/"
    write_fn(f"{table_dir.path}/{new_prefix}")
    listing = table_dir.spark.read.format("binaryFile").load(
        f"{table_dir.path}/{new_prefix}", recursiveFileLookup=True
    )
    staged_files = listing.select(
        substring_index("_metadata.file_path", new_prefix, -1).alias("name")
    )
    archive_moves = old_files.select(
        name_col.alias("source"), concat(lit(old_prefix), name_col).alias("target")
    )
    archive_moves.union(
        staged_files.select(concat(lit(new_prefix), name_col), name_col)
    ).write.parquet(f"{table_dir.path}/{staging_dir}/moves")
    table_dir.mark_complete(staging_dir)
    commit_pending_replacements(table_dir)


def list_pending_replacements(table_dir: Folder) -> list[str]:
    """List replacements that are fully staged but not yet committed. Partial writes are ignored."""
    return [
        name
        for name in table_dir.names(PENDING_DIR)
        if table_dir.is_complete(f"{PENDING_DIR}/{name}")
    ]


def commit_pending_replacements(table_dir: Folder) -> None:
    """Commit all fully staged replacements, resuming any that were interrupted."""
    for name in list_pending_replacements(table_dir):
        staging_dir = f"{PENDING_DIR}/{name}"
        if table_dir.exists(f"{staging_dir}/moves"):
            table_dir.move_files(
                table_dir.spark.read.schema(MOVES_SCHEMA).parquet(
                    f"{table_dir.path}/{staging_dir}/moves"
                )
            )
        else:
            _swap_partitions(table_dir, staging_dir)
        table_dir.move(staging_dir, f"{REPLACED_DIR}/{name}")


def _swap_partitions(table_dir: Folder, staging_dir: str) -> None:
    for partition in _list_partitions(table_dir, f"{staging_dir}/new"):
        if table_dir.exists(partition):
            table_dir.move(partition, f"{staging_dir}/old/{partition}")
        table_dir.move(f"{staging_dir}/new/{partition}", partition)


def _list_partitions(table_dir: Folder, root: str, subdir: str = "") -> list[str]:
    """List leaf partition directories that contain files or a completion marker, relative to ``root``."""
    names = table_dir.names(f"{root}/{subdir}")
    child_partitions = [f"{subdir}/{name}".lstrip("/") for name in names if "=" in name]
    if subdir and not child_partitions:
        return [subdir] if names or table_dir.is_complete(f"{root}/{subdir}") else []
    return [
        partition
        for child in child_partitions
        for partition in _list_partitions(table_dir, root, child)
    ]
