"""Gold stage: load the three dimensions and the fact table from silver.

Loads are incremental. Dimension members are derived from new factors, and fact candidates are the
new estimates plus a stored table of previously unmatched ones.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from carbonloom.operators.keys import join_nullsafe
from carbonloom.operators.ordering import number_keys
from carbonloom.plans.feeds import ESTIMATES, FACTORS
from carbonloom.plans.star import (
    classify_estimates,
    build_lineage_columns,
    sector_members,
    year_members,
)
from carbonloom.runtime import run_concurrently, staged
from carbonloom.settings import SOURCE_SYSTEM_CODE
from carbonloom.warehouse.arrivals import PendingLoads
from carbonloom.warehouse.catalog import Warehouse, build_audit_columns
from carbonloom.warehouse.tables import (
    DIMENSIONS,
    FACT,
    REGION_DIM,
    REGIONS,
    SECTOR_DIM,
    SILVER,
    WAITING_ESTIMATES,
    WITHDRAWN_FACTS,
    YEAR_DIM,
    Table,
)

FACTOR_DIMENSION_BUILDERS = {SECTOR_DIM: sector_members, YEAR_DIM: year_members}

FACT_ELIGIBILITY_FILTER = "outcome = 'loaded' AND sector_dim_id IS NOT NULL"


def add_members(
    warehouse: Warehouse,
    dimension: Table,
    members: DataFrame,
    source_code: str = SOURCE_SYSTEM_CODE,
    at: datetime | None = None,
) -> None:
    """Insert missing ``members`` with the next surrogate keys. ``members`` must be distinct."""
    existing_members = warehouse.read(dimension)
    id_column = f"{dimension.name}_id"
    missing_members = join_nullsafe(
        members, existing_members.select(*dimension.key), dimension.key, "left_anti"
    )
    with staged(warehouse.spark, missing_members) as new_members:
        numbered_members, member_count = number_keys(
            new_members, dimension.key[0], warehouse.files_for(new_members)
        )
        if not member_count:
            return
        max_id = existing_members.agg(greatest(F.max(id_column), lit(0))).scalar()
        metadata_columns = build_lineage_columns(
            dimension.key[0], source_code
        ) | build_audit_columns(at)
        warehouse.append(
            dimension,
            numbered_members.withColumns(
                {id_column: max_id + col("row_no"), **metadata_columns}
            ),
        )


def load_dimension(
    warehouse: Warehouse,
    dimension: Table,
    source_code: str = SOURCE_SYSTEM_CODE,
    at: datetime | None = None,
) -> None:
    """Load new dimension members from silver. Existing members keep their surrogate keys."""
    warehouse.create(dimension)
    if dimension == REGION_DIM:
        add_members(warehouse, dimension, warehouse.read(REGIONS), source_code, at)
        return
    factors = PendingLoads(warehouse, SILVER[FACTORS], warehouse.notes(dimension))
    if factors.loads:
        members = FACTOR_DIMENSION_BUILDERS[dimension](factors.rows())
        add_members(warehouse, dimension, members, source_code, at)
        warehouse.keep_notes(dimension, factors.bookmark)


def load_dimensions(
    warehouse: Warehouse,
    source_code: str = SOURCE_SYSTEM_CODE,
    at: datetime | None = None,
) -> None:
    """Load new members into all three dimensions."""
    warehouse.create(*DIMENSIONS.values())
    load = partial(load_dimension, warehouse, source_code=source_code, at=at)
    run_concurrently(
        warehouse.spark,
        *(partial(load, dimension) for dimension in DIMENSIONS.values()),
    )


def with_dimension_ids(
    warehouse: Warehouse, estimates: DataFrame, factors: DataFrame, years: DataFrame
) -> DataFrame:
    """Add any matching dimension IDs and the ``outcome`` used by ``FACT_ELIGIBILITY_FILTER``.

    All estimates are returned. ``years`` holds the year dimension rows to match against.
    """
    regions = warehouse.read(REGION_DIM).select("region_dim_id", "region_code")
    classified_estimates = classify_estimates(
        estimates, factors, regions, years.select("year_dim_id", "year")
    )
    sectors = warehouse.read(SECTOR_DIM).select("sector_dim_id", "sector_name")
    return join_nullsafe(classified_estimates, sectors, ["sector_name"], "left")


def _get_pending_estimates(
    warehouse: Warehouse, estimates: PendingLoads, facts: PendingLoads, source_code: str
) -> DataFrame:
    """Return new and previously unmatched estimates that have no existing or withdrawn fact.

    Only ``facts`` written since the last completed load can match, and there are usually none.
    """
    candidates = estimates.rows().select(*WAITING_ESTIMATES.types)
    if estimates.is_resumed:
        candidates = (
            candidates.unionByName(warehouse.read(WAITING_ESTIMATES))
            .repartition(warehouse.task_count(SILVER[FACTORS]), "factor_id")
            .dropDuplicates(["factor_id"])
        )
    exclusion_dfs = [facts.rows()]
    if warehouse.exists(WITHDRAWN_FACTS):
        exclusion_dfs.append(warehouse.read(WITHDRAWN_FACTS))
    for df in exclusion_dfs:
        source_facts = df.filter(col("source_system_code") == source_code)
        candidates = candidates.join(source_facts, "factor_id", "left_anti")
    return candidates


def load_facts(
    warehouse: Warehouse,
    source_code: str = SOURCE_SYSTEM_CODE,
    at: datetime | None = None,
) -> None:
    """Insert a fact for each eligible silver estimate that does not have one yet.

    Unmatched estimates are stored and retried on every load. Factors are bucketed by ID, so the
    join does not shuffle them unless they occupy only a few buckets.
    """
    warehouse.create(FACT, WAITING_ESTIMATES)
    checkpoint = warehouse.notes(WAITING_ESTIMATES)
    facts = PendingLoads(warehouse, FACT, checkpoint)
    estimates = PendingLoads(warehouse, SILVER[ESTIMATES], checkpoint)
    if not (
        facts.is_resumed
        and estimates.is_resumed
        and checkpoint["source_code"] == source_code
    ):
        facts, estimates = (
            PendingLoads(warehouse, table, {}) for table in (FACT, SILVER[ESTIMATES])
        )

    candidates = _get_pending_estimates(warehouse, estimates, facts, source_code)
    factors = warehouse.read_by_key(SILVER[FACTORS])
    years = warehouse.read(YEAR_DIM)
    with staged(
        warehouse.spark, with_dimension_ids(warehouse, candidates, factors, years)
    ) as classified:
        warehouse.make_room(FACT, classified)
        new_facts, fact_count = number_keys(
            classified.filter(FACT_ELIGIBILITY_FILTER),
            "factor_id",
            warehouse.task_count(FACT),
        )
        if fact_count:
            last_id = warehouse.last_id(FACT)
            generated_columns = {
                "fact_id": last_id + col("row_no")
            } | build_lineage_columns("factor_id", source_code)
            warehouse.append(
                FACT,
                new_facts.withColumns(generated_columns | build_audit_columns(at)),
                last_id + fact_count,
            )
        unmatched = classified.filter(
            f"NOT ({FACT_ELIGIBILITY_FILTER})"
        ).withColumnRenamed("region_code", "region")
        warehouse.rewrite(WAITING_ESTIMATES, unmatched)
    bookmarks = estimates.bookmark | PendingLoads(warehouse, FACT, {}).bookmark
    warehouse.keep_notes(WAITING_ESTIMATES, {"source_code": source_code, **bookmarks})


def run_gold(
    warehouse: Warehouse,
    source_code: str = SOURCE_SYSTEM_CODE,
    at: datetime | None = None,
) -> None:
    """Update gold from the stored silver tables: dimensions first, then facts."""
    at = at or datetime.now(UTC)
    warehouse.setup("silver", "gold")
    load_dimensions(warehouse, source_code, at)
    load_facts(warehouse, source_code, at)
