"""Tests for the helpers that operators use inside Spark tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carbonloom.llm.tasks import sum_over_partitions, limit_arrow_batch_size


def measure_max_batch_size(session):
    """Return the largest number of 1 MiB rows passed to a Python UDF in one Arrow batch."""

    @arrow_udf("bigint")
    def count_batch_rows(texts: pa.Array) -> pa.Array:
        return pa.repeat(len(texts), len(texts))

    texts_df = session.range(40, numPartitions=1).selectExpr(
        f"rpad(id, {2**20}, 'x') AS text"
    )
    return (
        texts_df.select(count_batch_rows("text").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )


def test_limits_arrow_batch_size_unless_explicitly_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    limit_arrow_batch_size(default_session)
    limit_arrow_batch_size(configured_session)
    assert (
        measure_max_batch_size(default_session) <= 9
        and measure_max_batch_size(configured_session) == 40
    )


def test_sums_counts_across_partitions(spark):
    def accumulate_counts(batches, counts):
        for batch in batches:
            np.add.at(counts, batch["id"].to_numpy() * 7 % len(counts), 1)

    total = sum_over_partitions(
        spark.range(100_000, numPartitions=5), accumulate_counts, 40_000
    )
    assert (total == np.bincount(np.arange(100_000) * 7 % 40_000)).all()
