"""Utilities for shared scratch storage, materialization and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from py4j.java_gateway import JavaObject
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# For JSON and ids, zstd output is about half the size of that of Spark's default codec.
ZSTD_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Use small row groups for unparsed documents. A row group is read by a single task, and one of the
# default size takes minutes to parse.
SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": str(2**21)}

_current_scratch_scope: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="carbonloom-"))
    return context.getCheckpointDir()


def _resolve_hadoop_path(
    context: SparkContext, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` (HDFS, object store or local) and ``Path`` for ``path``."""
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def make_folder(
    context: SparkContext, parent: str, label: str, temporary: bool = False
) -> str:
    """Create a uniquely named directory. If ``temporary``, it is deleted on application exit."""
    file_system, hadoop_path = _resolve_hadoop_path(
        context, f"{parent}/{label}-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(hadoop_path)
    if temporary:
        file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


@cache
def _scratch_root(context: SparkContext, parent: str) -> str:
    return make_folder(context, parent, "carbonloom", temporary=True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared storage path, valid until the ``scratch_scope`` or application ends."""
    parent = _current_scratch_scope.get() or _scratch_root(
        spark.sparkContext, get_checkpoint_dir(spark)
    )
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def _temporary_path(spark: SparkSession, label: str) -> Iterator[str]:
    path = scratch_path(spark, label)
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Streaming jobs must do this for every batch."""
    with _temporary_path(spark, "scope") as path:
        token = _current_scratch_scope.set(path)
        try:
            yield
        finally:
            _current_scratch_scope.reset(token)


def _write_and_read(
    df: DataFrame, path: str, spark: SparkSession, **options: str
) -> DataFrame:
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back, so it is computed only once.

    This truncates the lineage, and the result survives executor loss. Downstream reads benefit from
    column pruning, and Spark has accurate size statistics when planning broadcast joins.
    """
    return _write_and_read(df, scratch_path(df.sparkSession, "table"), df.sparkSession)


@contextmanager
def staged(spark: SparkSession, df: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete it on exit. Other tables created in the block are retained."""
    with _temporary_path(spark, "stage") as path:
        yield _write_and_read(df, path, spark, **options)


def get_size_in_bytes(df: DataFrame) -> int:
    """Return the file size of a ``materialize`` or ``staged`` result, otherwise Spark's estimate."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def isolated_commit_options() -> dict[str, str]:
    """Return write options that give an append its own staging directory.

    By default all appends to a path share a staging directory, and Hadoop's committer commits
    everything in it, including completed task output from an application that was killed.
    """
    return {"mapreduce.job.application.attempt.id": str(uuid.uuid4().int % 2**31)}


def repartition_small_scan(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a file scan by ``id_col`` if it has too few partitions to use half the cores.

    JSON compresses so well that even a small file can be expensive to parse. Large tables already
    have enough partitions and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(id_col) if 2 * df.rdd.getNumPartitions() < parallelism else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, raising any failure after all have finished."""
    # Each action gets its own copy of the caller's job group and scratch scope.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
