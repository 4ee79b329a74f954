"""Utilities for small files and scratch tables on the cluster's shared file system."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from haberdash.session import copy_session

# Per-task input sizes for file scans and shuffle reads. Both can expand many times over in memory.
SPLIT_BYTES, SHUFFLE_BYTES = 32 << 20, 16 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_tables: ContextVar[list | None] = ContextVar("scoped_tables", default=None)


class Folder:
    """A local, HDFS or object store directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_of(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._fs.makeQualified(path).toString()

    def names(self) -> list[str]:
        """List the names of direct children, or return an empty list if the path is missing."""
        path = self._path_of(self.uri)
        if not self._fs.exists(path):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(path)]

    def modified_at(self) -> int:
        return self._fs.getFileStatus(self._path_of(self.uri)).getModificationTime()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path, or 0 if missing."""
        path = self._path_of(self.uri)
        return (
            self._fs.getContentSummary(path).getLength() if self._fs.exists(path) else 0
        )

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a new text file."""
        staging_path = self._child(f".{generate_unique_name()}.draft")
        stream = self._fs.create(staging_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._rename_draft(staging_path, name)

    def create_folder(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Atomically create a directory by renaming a staging path populated by `write_fn`."""
        staging_path = self._child(f".{generate_unique_name()}.draft")
        write_fn(staging_path.toString())
        self._rename_draft(staging_path, name)

    def _rename_draft(self, staging_path, name: str) -> None:
        if self.holds(name) or not self._fs.rename(staging_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def _child(self, name: str):
        return self._path_of(f"{self.uri}/{name}")


class _ScratchTable(Folder):
    """A temporary directory with a random name. These are the only paths ever deleted."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark))

    def remove(self) -> None:
        self._fs.delete(self._path_of(self.uri), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path_of(self.uri))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return os.path.join(tempfile.gettempdir(), "haberdash")


def generate_unique_name() -> str:
    return uuid.uuid4().hex


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, grouped by application for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/haberdash-{app_id}/{generate_unique_name()}"


def materialize(
    rows: DataFrame, for_session: SparkSession | None = None, **parquet_options: str
) -> DataFrame:
    """Materialize `rows` as a Parquet table, kept until its scratch scope or the application ends.

    This truncates the lineage in a way that survives executor loss. Unlike an RDD checkpoint, the
    table has size statistics for join planning, and later scans benefit from column pruning.
    The table is read back in `for_session`, which defaults to the session of `rows`.
    """
    spark = for_session or rows.sparkSession
    table = _ScratchTable(spark)
    rows.write.options(**parquet_options).parquet(table.uri)
    if (scope := _scoped_tables.get()) is None:
        table.remove_at_exit()
    else:
        scope.append(table)
    return spark.read.schema(rows.schema).parquet(table.uri)


def session_with_bounded_splits(
    spark: SparkSession, paths: Iterable[str]
) -> SparkSession:
    """Copy the session, capping partition sizes so the task count scales with the data at `paths`.

    Existing settings that already produce smaller partitions are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES,
    }
    overrides = {
        name: min(limit, parse_bytes(spark.conf.get(name)))
        for name, limit in limits.items()
    }
    num_splits = sum(Folder(spark, path).size() for path in paths) // SPLIT_BYTES
    if num_splits > int(spark.conf.get("spark.sql.shuffle.partitions")):
        overrides["spark.sql.shuffle.partitions"] = num_splits
    return copy_session(spark, overrides)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread materialized inside the block."""
    tables: list[_ScratchTable] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query so files do not accumulate across iterations.

    Otherwise, Spark only removes them once the shuffle has been garbage collected.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")
