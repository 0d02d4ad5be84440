"""Definitions of all warehouse tables."""

from dataclasses import dataclass

from carbonloom.functions.casts import AMOUNT_TYPE
from carbonloom.plans.feeds import ESTIMATES, FACTORS, FEEDS, Feed
from carbonloom.plans.report import CHART_KEYS, REPORT_KEYS
from carbonloom.sources.dataset import SCHEMAS

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    ``schema`` lists ``name type`` pairs, separated by a comma and a space. Parquet does not enforce
    ``key``; the load jobs keep it unique. A ``bucketed`` table is bucketed by its key, which must
    be a single non-null column, so merges and joins on it avoid shuffling the existing rows.

    With ``by_load``, each append creates its own partition, which becomes visible atomically and
    allows incremental reads. If the table has a ``serial`` id, each partition also records the
    highest id so far, so the next id can be determined without scanning any data.
    """

    layer: str
    name: str
    schema: str
    key: tuple[str, ...] = ()
    bucketed: bool = False
    partitioned_by: tuple[str, ...] = ()
    by_load: bool = False
    serial: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(" ", 1) for column in self.schema.split(", "))

    @property
    def load_types(self) -> dict[str, str]:
        """The types of the partition columns that identify a load (storage metadata only)."""
        if not self.by_load:
            return {}
        return {"load_id": "string"} | ({"last_id": "bigint"} if self.serial else {})

    @property
    def label(self) -> str:
        return f"{self.layer}.{self.name}"


def _define_load_table(name: str, schema: str, serial: str | None = None) -> Table:
    return Table("bronze", name, schema, by_load=True, serial=serial)


def _define_run_range_table(name: str, schema: str, key: tuple[str, ...]) -> Table:
    """Define an API call table partitioned by run range; see ``RunRange``."""
    schema = f"{schema}, first_run bigint, last_run bigint"
    return Table("bronze", name, schema, key, partitioned_by=("first_run", "last_run"))


def _define_versioned_table(
    layer: str, name: str, schema: str, key: tuple[str, ...]
) -> Table:
    """Define a table that supports upserts; see ``VersionedTable``."""
    schema = f"{schema}, revision bigint, is_full boolean"
    return Table(
        layer, name, schema, key, partitioned_by=("revision", "is_full"), by_load=True
    )


def _build_feed_schema(feed: Feed) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in feed.fields)


_AUDIT_SCHEMA = "created timestamp, modified timestamp"
_LINEAGE_SCHEMA = (
    f"source_system_key string, source_system_code string, {_AUDIT_SCHEMA}"
)
_SCAN_KEYS = ("run_id", "sector")

# origin_id identifies a document's source: a saved API call or a row in another bronze table.
_LANDING_SCHEMA = (
    "raw_data string, fetched_at timestamp, loaded_at timestamp, origin_id bigint"
)

# Extraction also stores the fields needed to build each factor's estimate request.
BRONZE_FACTORS = _define_load_table(
    "emission_factors",
    f"bronze_id bigint, sector string, {_LANDING_SCHEMA}, "
    "run_id bigint, requested_sector string, page int, pos int, "
    "factor_id string, unit_type string, activity_id string, region string, year int",
    "bronze_id",
)
BRONZE_ESTIMATES = _define_load_table(
    "estimates",
    f"bronze_id bigint, activity_id string, {_LANDING_SCHEMA}, run_id bigint, chunk_no int, pos int",
    "bronze_id",
)
BRONZE = {FACTORS: BRONZE_FACTORS, ESTIMATES: BRONZE_ESTIMATES}

REGIONS = Table(
    "silver", "regions", "region_code string, country_name string", ("region_code",)
)
SILVER = {
    feed: Table(
        "silver",
        BRONZE[feed].name,
        f"{_build_feed_schema(feed)}, bronze_id bigint, fetched_at timestamp, {_AUDIT_SCHEMA}",
        ("factor_id",),
        bucketed=True,
        by_load=True,
    )
    for feed in FEEDS
}

REGION_DIM = Table(
    "gold",
    "region_dim",
    f"region_dim_id int, region_code string, country_name string, {_LINEAGE_SCHEMA}",
    ("region_code",),
)
SECTOR_DIM = Table(
    "gold",
    "sector_dim",
    f"sector_dim_id int, sector_name string, {_LINEAGE_SCHEMA}",
    ("sector_name",),
)
YEAR_DIM = Table(
    "gold", "year_dim", f"year_dim_id int, year int, {_LINEAGE_SCHEMA}", ("year",)
)
FACT = Table(
    "gold",
    "emission_factors_fact",
    "fact_id bigint, region_dim_id int, sector_dim_id int, year_dim_id int, factor_id string, "
    f"emission_factor_name string, co2e {AMOUNT_TYPE}, co2e_unit string, "
    f"activity_value {AMOUNT_TYPE}, activity_unit string, {_LINEAGE_SCHEMA}",
    ("factor_id",),
    bucketed=True,
    by_load=True,
    serial="fact_id",
)
DIMENSIONS = {"region": REGION_DIM, "sector": SECTOR_DIM, "year": YEAR_DIM}

REPORT_VIEW = "emission_factors_fact_vw"

CORE_TABLES = (*BRONZE.values(), REGIONS, *SILVER.values(), *DIMENSIONS.values(), FACT)

# The remaining tables are created by the jobs that use them.

REQUEST_CHUNKS = _define_load_table(
    "request_chunks",
    "run_id bigint, chunk_no int, request_count int, request_body string",
)
EXTRACTION_RUNS = _define_load_table(
    "extraction_runs",
    "run_id bigint, status string, factors_landed bigint, distinct_factors bigint, "
    "requests bigint, estimates_landed bigint, missing_activity_ids bigint, capped_scans bigint, "
    "feed string, sector string, call_no int, tries bigint, http_status int, cause string",
)
STORED_PAGES = Table(
    "bronze",
    "stored_pages",
    f"{SCHEMAS['search_responses']}, records bigint, attempt int",
    partitioned_by=("attempt",),
    by_load=True,
)
SCAN_PROGRESS = _define_versioned_table(
    "bronze",
    "scan_progress",
    "run_id bigint, sector string, pages_read int, records bigint, stop_reason string",
    _SCAN_KEYS,
)
FAILED_CALLS = _define_run_range_table(
    "failed_estimate_calls", SCHEMAS["estimate_responses"], ("call_id",)
)
ANSWERED_CHUNKS = _define_run_range_table(
    "answered_chunks",
    "run_id bigint, chunk_no int, call_id bigint",
    ("run_id", "chunk_no"),
)
SEARCH_CALLS = _define_run_range_table(
    "search_calls",
    "response_id bigint, run_id bigint, sector string, page int, http_status int, "
    "failure string, records bigint, total_results bigint",
    ("response_id",),
)
SCAN_STATUS = _define_versioned_table(
    "bronze",
    "scan_status",
    "run_id bigint, sector string, pages_read int, records bigint, "
    "complete boolean, waiting_for int, unread_pages int",
    _SCAN_KEYS,
)
INGEST_WINDOWS = _define_versioned_table(
    "bronze",
    "ingest_windows",
    "window_start timestamp, records bigint, malformed bigint, null_ids bigint, "
    "bad_casts bigint, reject_rate double",
    ("window_start",),
)
LOAD_SESSIONS = _define_versioned_table(
    "bronze",
    "load_sessions",
    "sector string, first_fetched timestamp, last_fetched timestamp, records bigint, "
    "lowest_bronze_id bigint, highest_bronze_id bigint",
    ("sector", "first_fetched"),
)

# Bronze ids restart when bronze is truncated, so the id alone is not a stable document key.
QUARANTINE = {
    feed: Table(
        "silver",
        f"rejected_{feed.name}",
        "bronze_id bigint, reason string, bad_fields array<string>, raw_data string, "
        "fetched_at timestamp, checksum bigint",
        ("bronze_id", "checksum"),
    )
    for feed in FEEDS
}
DUPLICATE_ESTIMATES = Table(
    "silver",
    "duplicate_estimates",
    f"{_build_feed_schema(ESTIMATES)}, bronze_id bigint, fetched_at timestamp",
    ("bronze_id", "fetched_at", "factor_id"),
)
CURRENT_FACTORS = _define_versioned_table(
    "silver",
    "current_factors",
    f"{_build_feed_schema(FACTORS)}, {_AUDIT_SCHEMA}",
    ("factor_id",),
)

WAITING_ESTIMATES = Table(
    "gold",
    "waiting_estimates",
    f"factor_id string, region string, year int, co2e {AMOUNT_TYPE}, co2e_unit string, "
    f"activity_value {AMOUNT_TYPE}, activity_unit string",
    ("factor_id",),
)
WITHDRAWN_FACTS = Table(
    "gold",
    "withdrawn_facts",
    "factor_id string, source_system_code string",
    ("factor_id", "source_system_code"),
)
REPORT_TOTALS = _define_versioned_table(
    "gold",
    "report_totals",
    "country_name string, sector_name string, year int, emission_factor_name string, "
    "co2e_unit string, activity_unit string, co2e_whole decimal(38,0), "
    f"co2e_fraction decimal(38,18), co2e_count bigint, min_co2e {AMOUNT_TYPE}, max_co2e {AMOUNT_TYPE}, "
    "factor_sum double, factor_count bigint, record_count bigint, added_records bigint, "
    "last_fact_id bigint",
    tuple(REPORT_KEYS),
)
CHARTS = _define_versioned_table(
    "gold",
    "charts",
    "sector_name string, year int, country_name string, avg_co2e double, report_rows bigint, "
    "record_count bigint, last_fact_id bigint",
    tuple(CHART_KEYS),
)

ALL_TABLES = (
    *CORE_TABLES,
    REQUEST_CHUNKS,
    EXTRACTION_RUNS,
    STORED_PAGES,
    SCAN_PROGRESS,
    FAILED_CALLS,
    ANSWERED_CHUNKS,
    SEARCH_CALLS,
    SCAN_STATUS,
    INGEST_WINDOWS,
    LOAD_SESSIONS,
    *QUARANTINE.values(),
    DUPLICATE_ESTIMATES,
    CURRENT_FACTORS,
    WAITING_ESTIMATES,
    WITHDRAWN_FACTS,
    REPORT_TOTALS,
    CHARTS,
)
