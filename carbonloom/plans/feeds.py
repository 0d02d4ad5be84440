"""Schemas and parsing for the two document types returned by the API: factors and estimates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from carbonloom.functions.arrays import names_where
from carbonloom.functions.casts import AMOUNT_TYPE, CASTS
from carbonloom.operators.documents import Field, parse_json_fields

IS_VALID = "status = 'valid'"


@dataclass(frozen=True)
class Feed:
    """A named document type and the typed fields extracted from it."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def content(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name != "factor_id"]

    def pick(self, *names: str) -> list[Field]:
        return [field for field in self.fields if field.name in names]


FACTORS = Feed(
    "factors",
    (
        Field("factor_id", path="id"),
        Field("activity_id"),
        Field("name"),
        Field("sector"),
        Field("category"),
        Field("source"),
        Field("region"),
        Field("year", "int"),
        Field("unit_type"),
        Field("unit"),
        Field("factor", AMOUNT_TYPE),
    ),
)

ESTIMATES = Feed(
    "estimates",
    (
        Field("factor_id", path="emission_factor.id"),
        Field("activity_id", path="emission_factor.activity_id"),
        Field("emission_factor_name", path="emission_factor.name"),
        Field("region", path="emission_factor.region"),
        Field("year", "int", "emission_factor.year"),
        Field("source", path="emission_factor.source"),
        Field("co2e", AMOUNT_TYPE),
        Field("co2e_unit"),
        Field("activity_value", AMOUNT_TYPE, "activity_data.activity_value"),
        Field("activity_unit", path="activity_data.activity_unit"),
    ),
)

FEEDS = (FACTORS, ESTIMATES)


def parse_documents(documents: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``raw_data`` into the typed columns of ``feed`` and validate each document.

    ``status`` is the first match among ``malformed_json``, ``null_id``, ``bad_cast`` and ``valid``.
    Numeric fields that are present but fail to cast are set to null and listed in ``bad_fields``.
    """
    bad_cast_flags = {
        field.name: field.bad_flag for field in feed.fields if field.type in CASTS
    }
    status_expr = f"""CASE
        WHEN NOT is_object THEN 'malformed_json'
        WHEN factor_id IS NULL THEN 'null_id'
        WHEN {" OR ".join(bad_cast_flags.values())} THEN 'bad_cast'
        ELSE 'valid'
    END"""
    return (
        parse_json_fields(documents, "raw_data", feed.fields)
        .selectExpr(
            "*",
            f"{status_expr} AS status",
            f"{names_where(bad_cast_flags)} AS bad_fields",
        )
        .drop("is_object", *bad_cast_flags.values())
    )
