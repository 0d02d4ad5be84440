"""Row counts and hash-based change detection for warehouse tables."""

from pyspark.sql import DataFrame, Row

from carbonloom.operators.keys import aggregate, union_all
from carbonloom.runtime import materialize
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.tables import CORE_TABLES, REPORT_VIEW, Table

_HASH_COLUMNS = ("hash_1", "hash_2")


def count_rows(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` of each core table and the reporting view."""
    objects = [
        (table.layer, table.name, "table", warehouse.read(table))
        for table in CORE_TABLES
    ]
    objects.append(("gold", REPORT_VIEW, "view", warehouse.report()))
    return union_all(
        df.selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS object_name",
            f"'{kind}' AS kind",
            "count(*) AS row_count",
        )
        for layer, name, kind, df in objects
    )


def _compute_fingerprints(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return two 64-bit hashes per row, with its ``serial`` id (0 if the table has none)."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, isnull({name})" for name in table.types)
    return warehouse.read(table).selectExpr(
        f"'{table.label}' AS table_name",
        f"{table.serial or '0L'} AS serial",
        *(f"xxhash64('{name}', {hash_inputs}) AS {name}" for name in _HASH_COLUMNS),
    )


def record_fingerprints(warehouse: Warehouse) -> DataFrame:
    """Snapshot the row hashes of all core tables. The hashes cover ids and audit timestamps."""
    return materialize(
        union_all(
            _compute_fingerprints(warehouse, table).selectExpr(
                "table_name",
                f"{warehouse.last_id(table) if table.serial else 0:d}L AS last_id",
                *_HASH_COLUMNS,
            )
            for table in CORE_TABLES
        )
    )


def _compute_digests(
    fingerprints: DataFrame, predicate: str, *extra_aggs: str
) -> dict[str, Row]:
    """Return each table's row count and order-independent digest of rows matching ``predicate``."""
    sums = ", ".join(
        f"sum(if({predicate}, CAST({name} AS decimal(20,0)), NULL))"
        for name in _HASH_COLUMNS
    )
    aggs = (
        "count(*) AS rows",
        f"array(count_if({predicate}), {sums}) AS digest",
        *extra_aggs,
    )
    digests = aggregate(fingerprints, ["table_name"], *aggs)
    return {row.table_name: row for row in digests.collect()}


def count_changes_since(warehouse: Warehouse, snapshot_df: DataFrame) -> DataFrame:
    """Return ``rows_before``, ``rows_now`` and the updated or deleted row count per core table.

    A table is unchanged if its hash sums, up to the snapshot's last id, still match the snapshot.
    Only tables that differ are shuffled for a row-by-row comparison.
    """
    old_digests = _compute_digests(snapshot_df, "true", "max(last_id) AS last_id")
    fingerprints = {
        table.label: _compute_fingerprints(warehouse, table) for table in CORE_TABLES
    }
    dfs_with_last_id = (
        df.selectExpr(
            "*",
            f"{old_digests[label].last_id if label in old_digests else 0:d}L AS last_id",
        )
        for label, df in fingerprints.items()
    )
    new_digests = _compute_digests(union_all(dfs_with_last_id), "serial <= last_id")

    def build_comparison_row(label: str) -> str:
        old = old_digests.get(label)
        new = new_digests.get(label)
        num_changed = 0
        if old and not (new and new.digest == old.digest):
            old_hashes = snapshot_df.filter(f"table_name = '{label}'").select(
                *_HASH_COLUMNS
            )
            num_changed = old_hashes.exceptAll(
                fingerprints[label].select(*_HASH_COLUMNS)
            ).count()
        return f"('{label}', {old.rows if old else 0}L, {new.rows if new else 0}L, {num_changed}L)"

    return warehouse.spark.sql(
        f"VALUES {', '.join(map(build_comparison_row, fingerprints))}"
        " AS compared (table_name, rows_before, rows_now, rows_changed)"
    )
