"""Start streaming jobs and backfill them from stored tables."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from carbonloom.operators.ordering import build_range_predicates
from carbonloom.runtime import SPLITTABLE_WRITE_OPTIONS, run_concurrently, scratch_path

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = Lock()


class StreamReplay:
    """Replays the rows of ``table``, unchanged, as a file source ``stream``, one slice at a time.

    Slices are consecutive, roughly equal-sized ranges of the integer column ``order_column``.
    """

    def __init__(self, table: DataFrame, order_column: str, slices: int = 3) -> None:
        self.spark = table.sparkSession
        self._table = table
        self._inbox = scratch_path(self.spark, "inbox")
        self._undelivered = iter(build_range_predicates(table, order_column, slices))
        self.deliver()
        self.stream = self.spark.readStream.schema(table.schema).parquet(self._inbox)

    def deliver(self) -> bool:
        """Append the next slice to the stream's input directory. Return False if none remain."""
        predicate = next(self._undelivered, None)
        if predicate is not None:
            writer = self._table.filter(predicate).write.options(
                **SPLITTABLE_WRITE_OPTIONS
            )
            writer.parquet(self._inbox, mode="append")
        return predicate is not None


def start(
    spark: SparkSession, job: DataStreamWriter, partitions: int | None = None
) -> StreamingQuery:
    """Start a job, overriding the session's shuffle partition count if ``partitions`` is given.

    A stateful job commits one state store per partition in every micro-batch, regardless of size.
    """
    with _SETTINGS_LOCK:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, partitions or original_partitions)
        try:
            return job.start()
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)


def process_available_data(
    spark: SparkSession,
    job: DataStreamWriter,
    checkpoint_dir: str,
    partitions: int | None = None,
) -> None:
    """Start a streaming job from its checkpoint, process all available data, and stop."""
    job = job.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    query = start(spark, job, partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_replay(
    job: DataStreamWriter, *replays: StreamReplay, partitions: int | None = None
) -> None:
    """Run a job over all slices of ``replays``, restarting from the checkpoint between slices."""
    spark = replays[0].spark
    checkpoint_dir = scratch_path(spark, "checkpoint")
    process_available_data(spark, job, checkpoint_dir, partitions)
    while any(run_concurrently(spark, *(replay.deliver for replay in replays))):
        process_available_data(spark, job, checkpoint_dir, partitions)
