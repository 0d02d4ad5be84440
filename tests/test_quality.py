"""Test the data quality checks on edge cases not covered by the shared tables."""

from decimal import Decimal

from carbonloom.functions.casts import AMOUNT_TYPE
from carbonloom.quality.calls import summarise_call_health
from carbonloom.quality.estimates import PEER_KEYS, find_outliers
from carbonloom.quality.integrity import check_star_schema
from carbonloom.quality.payloads import count_landed, profile_keys
from carbonloom.sources.replies import ESTIMATE
from tests.builders import (
    time_at,
    bronze,
    make_estimate_call,
    make_df,
    collect_sorted_rows,
    table,
)


def test_minimum_call_interval_is_checked_with_microsecond_precision(spark):
    micros = [0, 0, 0, 500_000, 999_999, 1_499_998, 1_999_998, 9_000_000]
    calls = [
        make_estimate_call(n, n, {}, fetched_at=time_at(microseconds=m))
        for n, m in enumerate(micros)
    ]
    health_df = summarise_call_health(
        table(spark, "estimate_responses", calls + calls[:2]), ESTIMATE, pause=0.5
    )
    assert collect_sorted_rows(
        health_df, "calls", "failed_calls", "repeat_calls", "hasty_calls"
    ) == [(8, 0, 0, 4)]


def test_profile_keys_distinguishes_types_and_keeps_last_duplicate_key(spark):
    # Synthetic edge-case and malformed documents.
    documents = [
        r'{"a": "1", "b": "true", "c": "{\"x\": 1}", "d": ":"}',
        '{"a": {"gone": 1}, "a": 1.5, "A": [{"inside": 1}]}',
        '{"p": {"q": null, "q": false, "r": {"deep": 1}}, "p.q": true, "": {}}',
        '{"a": "1"} trailing',
        '{"a": "1"}',
        '[{"a": 1}]',
        "{}",
    ]
    assert collect_sorted_rows(
        profile_keys(bronze(spark, documents)), "path", "json_type", "documents"
    ) == [
        ("", "object", 1),
        ("A", "array", 1),
        ("a", "number", 1),
        ("a", "string", 2),
        ("b", "string", 1),
        ("c", "string", 1),
        ("d", "string", 1),
        ("p", "object", 1),
        ("p.q", "boolean", 1),
        ("p.r", "object", 1),
    ]


def test_count_landed_returns_totals_for_empty_tables(spark):
    assert collect_sorted_rows(count_landed(bronze(spark, []), bronze(spark, []))) == [
        ("all_estimates", None, 0, None),
        ("all_factors", None, 0, 0),
    ]


def test_check_star_schema_reports_orphan_and_duplicate_keys(spark):
    def make_dimension(name, key_ddl, *rows):
        return make_df(
            spark, f"{name}_dim_id int, {key_ddl}, source_system_key string", rows
        )

    facts_df = make_df(
        spark,
        "source_system_key string, region_dim_id int, sector_dim_id int, year_dim_id int",
        [
            ("sound", 1, 1, 1),
            ("blank", None, None, None),
            ("lost", 9, 9, 9),
            ("lost", 9, 1, 1),
        ],
    )
    dimensions = {
        "region": make_dimension(
            "region", "region_code string", (1, "US", "r"), (2, "US", "r")
        ),
        "sector": make_dimension(
            "sector", "sector_name string", (1, None, "s"), (2, None, "s"), (3, "", "s")
        ),
        "year": make_dimension("year", "year int", (1, 2021, "y"), (1, 2021, "y")),
    }
    assert collect_sorted_rows(check_star_schema(facts_df, dimensions)) == [
        ("orphan_region", "lost", 2),
        ("orphan_sector", "lost", 1),
        ("orphan_year", "lost", 1),
        ("repeated_fact", "lost", 2),
        ("repeated_region", "r", 2),
        ("repeated_sector", "s", 2),
        ("repeated_year", "y", 2),
    ]


def test_outlier_thresholds_are_exclusive(spark):
    amounts = [1, 2, 10, 10, 10, 50, 51, 0, -700]
    facts_df = make_df(
        spark, f"co2e {AMOUNT_TYPE}", [(Decimal(co2e),) for co2e in amounts]
    ).selectExpr(
        "*",
        "1 AS activity_value",
        "'key' AS source_system_key",
        *(f"string(NULL) AS {key}" for key in PEER_KEYS),
    )
    assert collect_sorted_rows(find_outliers(facts_df)) == [
        ("key", 1, 10, 7, "low"),
        ("key", 51, 10, 7, "high"),
    ]
