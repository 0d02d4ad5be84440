"""Live and replay implementations of the emissions service.

Both return DataFrames of saved API calls, so they share all downstream processing.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import carbonloom.settings
import carbonloom.sources.client
from carbonloom.operators.keys import union_all
from carbonloom.runtime import materialize
from carbonloom.settings import ExtractOptions
from carbonloom.sources.client import ServiceClient
from carbonloom.sources.dataset import SCHEMAS, Dataset
from carbonloom.sources.paging import (
    SCAN_KEYS,
    plan_next_pages,
    find_active_scans,
    evaluate_pagination,
    with_progress,
)
from carbonloom.sources.replies import ESTIMATE, SEARCH, Endpoint, summarise_calls

# Only these modules run on executors. Pickle them by value so the package isn't required there.
cloudpickle.register_pickle_by_value(carbonloom.settings)
cloudpickle.register_pickle_by_value(carbonloom.sources.client)


class Service(Protocol):
    def search(
        self,
        sectors: DataFrame,
        options: ExtractOptions,
        progress: DataFrame | None = None,
    ) -> DataFrame:
        """Return search calls for ``sectors``, skipping pages that ``progress`` marks as read."""

    def estimate(self, chunks: DataFrame) -> DataFrame:
        """Return estimate calls for ``chunks`` (``run_id``, ``chunk_no``, ``request_body``)."""


@dataclass(frozen=True)
class SavedService:
    """Replays any number of runs from their saved API calls."""

    search_responses: DataFrame
    estimate_responses: DataFrame | None = None

    def of_run(self, run_id: int) -> "SavedService":
        """Return a service that replays only the calls for ``run_id``."""
        saved_dfs = (self.search_responses, self.estimate_responses)
        run_filter = col("run_id") == run_id
        return SavedService(
            *(calls.where(run_filter) for calls in saved_dfs if calls is not None)
        )

    def search(
        self,
        sectors: DataFrame,
        options: ExtractOptions,
        progress: DataFrame | None = None,
    ) -> DataFrame:
        if progress is None:
            return self.search_responses
        unread = with_progress(self.search_responses, progress).where(
            "page > pages_before"
        )
        return unread.select(*self.search_responses.columns)

    def estimate(self, chunks: DataFrame) -> DataFrame:
        if self.estimate_responses is None:
            raise ValueError("no saved estimate calls were given")
        return self.estimate_responses


@dataclass(frozen=True)
class LiveService:
    """Calls the API from the executors for a single run.

    Calls are materialized to shared storage before they are read, so only a task retry repeats
    them. Concurrency is bounded by the API rate limits rather than the cluster size.
    If ``archive`` is set, calls are also appended to that dataset directory with the same IDs, for
    auditing or replay.
    """

    client: ServiceClient
    run_id: int
    archive: str | None = None

    def search(
        self,
        sectors: DataFrame,
        options: ExtractOptions,
        progress: DataFrame | None = None,
    ) -> DataFrame:
        """Fetch pages in batches, partitioning by page to spread each sector across tasks."""
        scans = with_progress(
            sectors.selectExpr(f"{self.run_id:d}L AS run_id", "sector"), progress
        )
        next_pages = scans.selectExpr(*SCAN_KEYS, "pages_before + 1 AS page")
        fetch_pages = partial(self.client.search, options=options)
        batches = []
        last_id = self._last_archived(sectors.sparkSession, SEARCH)
        while True:
            batches.append(self._make_calls(next_pages, fetch_pages, SEARCH, last_id))
            summaries = summarise_calls(batches[-1], options)
            pages = evaluate_pagination(
                summaries, sectors, options.record_cap, progress
            )
            progress = materialize(find_active_scans(pages))
            if progress.isEmpty():
                return union_all(batches)
            next_pages = plan_next_pages(progress, options)
            last_id = batches[-1].agg(F.max(SEARCH.call_id)).first()[0]

    def estimate(self, chunks: DataFrame) -> DataFrame:
        requests = chunks.select(*ESTIMATE.request, "request_body")
        last_id = self._last_archived(chunks.sparkSession, ESTIMATE)
        return self._make_calls(requests, self.client.estimate, ESTIMATE, last_id)

    def _last_archived(self, spark: SparkSession, endpoint: Endpoint) -> int:
        if self.archive is None:
            return 0
        return Dataset(spark, self.archive).last_call(endpoint.table, endpoint.call_id)

    def _make_calls(
        self,
        requests: DataFrame,
        send_requests: Callable[[Iterable[dict], int], Iterator[dict]],
        endpoint: Endpoint,
        last_id: int,
    ) -> DataFrame:
        """Send requests round-robin across partitions, assigning call IDs above ``last_id``."""
        num_partitions = self.client.callers
        id_column = endpoint.call_id
        schema = StructType.fromDDL(SCHEMAS[endpoint.table])
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            rows = (row for batch in batches for row in batch.to_pylist())
            for index, call in enumerate(send_requests(rows, partition_id)):
                record = {
                    id_column: last_id + 1 + index * num_partitions + partition_id,
                    **call,
                }
                yield pa.RecordBatch.from_pylist([record], arrow_schema)

        *group_keys, sequence_column = endpoint.request
        partition_expr = expr(
            f"int(pmod(bigint(hash({', '.join(group_keys)})) + {sequence_column}, {num_partitions:d}))"
        )
        partitioned = requests.repartitionById(
            num_partitions, partition_expr
        ).sortWithinPartitions(*endpoint.request)
        calls = materialize(partitioned.mapInArrow(fetch_partition, schema))
        if self.archive:
            Dataset(requests.sparkSession, self.archive).append_calls(
                endpoint.table, calls
            )
        return calls
