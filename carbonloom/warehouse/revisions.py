"""Upserts on plain Parquet tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from carbonloom.operators.keys import first_per_key, join_nullsafe
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.tables import Table


class VersionedTable:
    """A merge-on-read table: each write adds a partition, and reads return the latest row per key.

    Upsert cost scales with the number of changed rows, and a failed upsert leaves the table intact.
    After ``full_every`` revisions, the next one is a full snapshot and readers skip the older ones.
    """

    def __init__(
        self, warehouse: Warehouse, table: Table, full_every: int = 16
    ) -> None:
        warehouse.create(table)
        self.warehouse = warehouse
        self.table = table
        self.full_every = full_every
        self.columns = [
            name for name in table.types if name not in table.partitioned_by
        ]

    @property
    def revision(self) -> int:
        """The current revision, equal to the number of non-empty writes so far."""
        return max(self._live_revisions(), default=0)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key. Later writes are not visible in the result.

        If given, ``matching`` is a DataFrame of key columns that filters rows before deduplication.
        """
        live_revisions = self._live_revisions()
        df = self._stored(live_revisions)
        if matching is not None:
            df = join_nullsafe(df, matching, matching.columns, "left_semi")
        if len(live_revisions) > 1:
            df = first_per_key(df, self.table.key, [desc("revision")])
        return df.select(*self.columns)

    def versions(self) -> DataFrame:
        """Return all row versions, current and superseded, from the last full snapshot onward."""
        return self._stored(self._live_revisions()).select(*self.columns)

    def highest(self, column: str) -> int:
        """Return the maximum value of ``column``, or 0 if there is none.

        Only the latest revision is read, so the column must increase with every write.
        """
        return (
            self._stored(self._live_revisions()[-1:]).agg(F.max(column)).first()[0] or 0
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        if len(self._live_revisions()) < self.full_every:
            self._write(df, is_full=False)
        else:
            unchanged_df = join_nullsafe(self.read(), df, self.table.key, "left_anti")
            self.replace(unchanged_df.unionByName(df.select(*self.columns)))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. An empty DataFrame leaves the current rows unchanged."""
        # Revisions superseded by an earlier full snapshot have long been unused, so drop them.
        live_revisions = self._live_revisions()
        partitions = self.warehouse.partitions(self.table)
        superseded = [
            part for part in partitions if int(part["revision"]) not in live_revisions
        ]
        self.warehouse.forget_partitions(self.table, superseded)
        self._write(df, is_full=True)

    def _stored(self, revisions: list[int]) -> DataFrame:
        return self.warehouse.read(self.table).filter(col("revision").isin(revisions))

    def _write(self, df: DataFrame, is_full: bool) -> None:
        partition_columns = {
            "revision": lit(self.revision + 1),
            "is_full": lit(is_full),
        }
        self.warehouse.append(self.table, df.withColumns(partition_columns))

    def _live_revisions(self) -> list[int]:
        partitions = self.warehouse.partitions(self.table)
        full_revisions = [
            int(part["revision"]) for part in partitions if part["is_full"] == "true"
        ]
        latest_revision = max((int(part["revision"]) for part in partitions), default=0)
        return list(range(max(full_revisions, default=1), latest_revision + 1))
