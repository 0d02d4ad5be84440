"""API call tables partitioned by run range, so a micro-batch reads only overlapping partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from carbonloom.operators.keys import join_nullsafe
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.tables import Table


class RunRange:
    """The inclusive range from the minimum to the maximum ``run_id`` in ``calls_df``.

    Rows are written to a single partition keyed by both bounds, so file and partition counts scale
    with the number and size of batches rather than the number of runs per batch.
    """

    def __init__(self, warehouse: Warehouse, calls_df: DataFrame) -> None:
        self._warehouse = warehouse
        bounds = calls_df.selectExpr("min(run_id)", "max(run_id)").first()
        self._first, self._last = (lit(bound).cast("bigint") for bound in bounds)

    def label(self, df: DataFrame) -> DataFrame:
        """Add this range's partition columns to ``df``."""
        return df.withColumns({"first_run": self._first, "last_run": self._last})

    def read(self, table: Table) -> DataFrame:
        """Read the rows whose ``run_id`` is in this range."""
        overlaps = (col("first_run") <= self._last) & (col("last_run") >= self._first)
        df = self._warehouse.read(table).filter(overlaps).drop(*table.partitioned_by)
        return df.filter(col("run_id").between(self._first, self._last))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, whose runs must be in this range."""
        self._warehouse.append(table, self.label(df.hint("rebalance")))

    def insert_absent(self, table: Table, df: DataFrame) -> None:
        """Insert the rows of ``df`` whose key is not yet in the table.

        ``df`` must have one row per key, and its runs must be in this range.
        """
        existing_keys = self.read(table).select(*table.key)
        self.append(table, join_nullsafe(df, existing_keys, table.key, "left_anti"))


def create_run_range_tables(warehouse: Warehouse, *table_defs: Table) -> None:
    """Create missing API call tables and migrate any with per-run partitions to run ranges."""
    warehouse.create(*table_defs)
    for table in table_defs:
        df = warehouse.spark.table(warehouse.qualified(table))
        if "first_run" not in df.columns:
            warehouse.rewrite(
                table, RunRange(warehouse, df).label(df.hint("rebalance"))
            )
