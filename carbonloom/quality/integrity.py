"""Check the star schema's foreign key and unique constraints, which Parquet does not enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from carbonloom.operators.keys import aggregate, join_nullsafe, union_all
from carbonloom.warehouse.catalog import Warehouse
from carbonloom.warehouse.tables import DIMENSIONS, FACT


def _count_violations(df: DataFrame, violation: str) -> DataFrame:
    counts = aggregate(df, ["source_system_key"], "count(*) AS row_count")
    return counts.selectExpr(f"'{violation}' AS violation", "*")


def check_star_schema(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find orphaned facts and duplicate keys. The result is empty if there are no violations.

    ``dimensions`` must have the keys ``region``, ``sector`` and ``year``.
    """
    violations = [_count_violations(facts, "repeated_fact").filter("row_count > 1")]
    for name, table in DIMENSIONS.items():
        dimension = dimensions[name]
        surrogate_key = f"{table.name}_id"
        orphans = facts.dropna(subset=[surrogate_key]).join(
            dimension, surrogate_key, "left_anti"
        )
        duplicate_keys = aggregate(dimension, table.key, "count(*) AS copies").filter(
            "copies > 1"
        )
        duplicates = join_nullsafe(dimension, duplicate_keys, table.key, "left_semi")
        violations += [
            _count_violations(orphans, f"orphan_{name}"),
            _count_violations(duplicates, f"repeated_{name}"),
        ]
    return union_all(violations)


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run ``check_star_schema`` on the stored gold tables."""
    dimensions = {name: warehouse.read(table) for name, table in DIMENSIONS.items()}
    return check_star_schema(warehouse.read(FACT), dimensions)
