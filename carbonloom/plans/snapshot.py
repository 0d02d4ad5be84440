"""Silver and gold layers computed directly from bronze, for analysis without a warehouse."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from carbonloom.plans.feeds import ESTIMATES, FACTORS, Feed, parse_documents
from carbonloom.plans.report import build_report
from carbonloom.plans.silver import (
    first_valid,
    map_regions_to_countries,
    extract_region_codes,
)
from carbonloom.plans.star import FACT_COLUMNS, match_estimates, year_members
from carbonloom.runtime import materialize, run_concurrently
from carbonloom.sources.dataset import Dataset


class Catalog(NamedTuple):
    """Lookup tables for matching estimates, each materialized once so its size is known.

    The size statistics let Spark plan broadcast joins up front when regions and years are small,
    instead of shuffling all estimates on those skewed keys.
    """

    factors: DataFrame
    regions: DataFrame
    years: DataFrame

    @classmethod
    def of(
        cls, factor_rows: DataFrame, countries: DataFrame | None = None
    ) -> "Catalog":
        """Build a catalog from parsed factors, adding country names if ``countries`` is given."""

        def build_factors_and_years() -> tuple[DataFrame, DataFrame]:
            factors = materialize(first_valid(factor_rows))
            return factors, materialize(year_members(factors))

        def build_regions() -> DataFrame:
            codes = extract_region_codes(factor_rows)
            return materialize(
                codes
                if countries is None
                else map_regions_to_countries(codes, countries)
            )

        (factors, years), regions = run_concurrently(
            factor_rows.sparkSession, build_factors_and_years, build_regions
        )
        return cls(factors, regions, years)


class Snapshot(Dataset):
    """The tables an initial load would produce, without surrogate keys or audit timestamps."""

    def rows(self, feed: Feed) -> DataFrame:
        """Parse and validate all documents in a feed. Not cached, so each use parses them again."""
        return parse_documents(self.bronze(feed), feed).drop("raw_data", "bad_fields")

    def silver(self, feed: Feed) -> DataFrame:
        """Return a feed's valid, deduplicated rows. Intended for plans that read them once."""
        return first_valid(self.rows(feed))

    @cached_property
    def factor_rows(self) -> DataFrame:
        """Parsed factor documents, materialized once to derive factors, regions and years."""
        return materialize(self.rows(FACTORS))

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.of(self.factor_rows, self.countries)

    @cached_property
    def facts(self) -> DataFrame:
        return match_estimates(self.silver(ESTIMATES), *self.catalog).select(
            *FACT_COLUMNS
        )

    @cached_property
    def report(self) -> DataFrame:
        return build_report(self.facts)
