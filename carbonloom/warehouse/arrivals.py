"""Find the loads of a table that a job has not yet processed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.tables import Table


class PendingLoads:
    """The loads of ``source`` that follow its bookmark in ``notes``.

    A job saves the ``bookmark`` on its target table as its final step, so an interrupted job
    reprocesses the same loads. If the bookmarked load no longer exists because the source was
    truncated or overwritten, all loads are treated as new and ``is_resumed`` is false.
    """

    def __init__(
        self, warehouse: Warehouse, source: Table, notes: Mapping[str, str | None]
    ):
        self._warehouse, self._source = warehouse, source
        load_ids = [None, *warehouse.loads(source)]
        self.is_resumed = source.label in notes and notes[source.label] in load_ids
        self.loads = load_ids[
            load_ids.index(notes[source.label]) + 1 if self.is_resumed else 1 :
        ]
        self.bookmark = {source.label: load_ids[-1]}

    def rows(self) -> DataFrame:
        return self._warehouse.read(self._source, self.loads)
