"""Tests for sketch accuracy, sampling properties and model performance on held-out factors."""

import math
from decimal import Decimal

import pytest

from carbonloom.analytics import queries
from carbonloom.analytics.comparisons import compare_regions, rollup_by_region
from carbonloom.analytics.factor_model import predict_factors
from carbonloom.analytics.sector_model import suggest_sectors
from carbonloom.analytics.series import group_aliases
from carbonloom.analytics.sketches import (
    catalog_growth,
    frequent_activities,
    sample_for_audit,
)
from carbonloom.plans.feeds import ESTIMATES, FACTORS, parse_documents
from carbonloom.sources.lookups import list_sectors
from carbonloom.statements import StatementRegistry
from tests.builders import time_at, bronze, estimate, factor, collect_sorted_rows
from tests.comparison import connect

STATEMENTS = StatementRegistry()


def query_statement(data_dir, columns, statement_name, clauses=""):
    with connect(data_dir) as connection:
        return connection.sql(
            f"SELECT {columns} FROM ({STATEMENTS.sql(statement_name)}) {clauses}"
        ).fetchall()


def test_catalog_growth_counts_an_empty_id_and_starts_weeks_in_utc(spark):
    sunday = bronze(spark, [factor("")], 1, time_at(hours=-12, microseconds=-1))
    monday = bronze(spark, [factor(""), factor("a")], 2, time_at(hours=-12))
    growth = catalog_growth(sunday.union(monday).selectExpr("*", "'Energy' AS sector"))
    assert collect_sorted_rows(growth.drop("sector")) == [
        (time_at(days=-7).date(), 1, 1, 1),
        (time_at().date(), 2, 2, 2),
    ]


def test_frequent_activities_finds_heavy_hitters(spark):
    activity_expr = """CASE
        WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 IN (1, 2, 4) THEN '' WHEN id % 300 = 5 THEN 'minor'
        ELSE concat('rare-', id) END AS activity_id"""
    df = (
        spark.range(300_000)
        .selectExpr(activity_expr)
        .union(spark.range(999).selectExpr("NULL"))
    )
    assert collect_sorted_rows(frequent_activities(df)) == [
        ("", pytest.approx(3_000, abs=750), 300_000),
        ("hot", pytest.approx(100_000, abs=750), 300_000),
    ]
    assert frequent_activities(df.where("activity_id IS NULL")).collect() == []


def test_sector_model_outperforms_majority_class_baseline(spark, data_dir):
    suggestions = queries.sector_suggestion(spark, data_dir)
    labelled = suggestions.toPandas().query("labelled")
    accuracy = (labelled.sector == labelled.predicted_sector).mean()
    baseline = labelled.sector.value_counts(normalize=True).max()
    assert accuracy >= baseline + 0.2
    metrics = queries.sector_model_accuracy(spark, data_dir).first()
    assert metrics == pytest.approx((len(labelled), accuracy, baseline))


def test_sector_model_has_no_target_leakage(spark):
    sectors = list_sectors(spark, ["Energy", "Water"])

    def predict(documents):
        suggestions = suggest_sectors(
            parse_documents(bronze(spark, documents), FACTORS), sectors
        )
        return dict(collect_sorted_rows(suggestions, "factor_id", "predicted_sector"))

    unlabelled = [
        factor("null", None, None),
        factor("empty", "", "water"),
        factor("new", "Unheard", ""),
    ]
    majority_class = [factor(f"e{n}", "Mains power") for n in range(30)]
    assert set(
        predict([*majority_class, *unlabelled, factor("only", "Tap", "Water")]).values()
    ) == {"Energy"}
    assert set(predict(unlabelled).values()) == {None}


def test_factor_model_halves_error_of_unit_median_baseline(spark, data_dir):
    predictions = queries.hidden_factor_model(spark, data_dir)
    predictions_pdf = predictions.toPandas()
    assert predictions_pdf.predicted.between(0, math.inf, inclusive="neither").all()
    labelled = predictions_pdf.dropna(subset="observed")
    unit_medians = labelled.groupby("unit", dropna=False)["observed"].transform(
        "median"
    )
    error, baseline = (
        (predicted / labelled.observed).map(math.log).abs().median()
        for predicted in (labelled.predicted, unit_medians)
    )
    assert error <= baseline / 2
    metrics = queries.factor_model_error(spark, data_dir).first()
    assert metrics == pytest.approx((len(labelled), error, baseline), 0.02)


def test_factor_model_has_no_target_leakage(spark):
    documents = [factor(f"f{n}") for n in range(30)] + [
        {"id": "bare", "unit_type": "Energy"}
    ]
    factors = parse_documents(bronze(spark, documents), FACTORS)

    def predict(amounts):
        estimates = bronze(
            spark, [estimate(f"f{n}", co2e) for n, co2e in enumerate(amounts)]
        )
        predictions = predict_factors(factors, parse_documents(estimates, ESTIMATES))
        return dict(collect_sorted_rows(predictions, "factor_id", "predicted"))

    baseline = predict([400] * 25)
    with_outlier = predict([9e9] + [400] * 24)
    assert baseline["f0"] == with_outlier["f0"] == pytest.approx(0.4, rel=1e-4)
    assert baseline["bare"] > 0
    assert set(predict([]).values()) == {None}


def test_alias_matching_only_trims_and_ignores_ascii_case(spark):
    names = [("c", " Heat "), ("b", "heat"), ("b", "Steam"), ("a", "STEAM")]
    names += [("d", "Öl"), ("e", "öl")]
    names += [("f", " "), ("g", ""), ("h", None), ("i", None), (None, "Heat")]
    documents = [
        factor(n, name, activity_id=activity)
        for n, (activity, name) in enumerate(names)
    ]
    assert collect_sorted_rows(
        group_aliases(parse_documents(bronze(spark, documents), FACTORS))
    ) == [
        *((id, "a", 3, 4) for id in "abc"),
        *((id, id, 1, 1) for id in "defghi"),
    ]


def test_region_rollup_allows_empty_string_area(spark):
    documents = [estimate("a", region="-us"), estimate("b", region="")]
    estimates = parse_documents(bronze(spark, documents), ESTIMATES)
    areas = rollup_by_region(estimates.withColumnRenamed("region", "region_code"))
    counts = collect_sorted_rows(areas, "area", "depth", "fact_count", "own_facts")
    assert counts == [("", 0, 2, 1), ("-US", 1, 1, 1)]


def test_compare_regions_uses_full_precision_and_breaks_ties_by_region(spark):
    high = "999999999999999999.999999999999999999"
    low = "999999999999999999.999999999999999998"
    amounts = {"D": high, "C": high, "B": low, "A": low}
    documents = [estimate("f", co2e, region) for region, co2e in amounts.items()]
    comparison_df = compare_regions(
        parse_documents(bronze(spark, documents), ESTIMATES)
    )
    assert collect_sorted_rows(
        comparison_df, "lowest_region", "highest_region", "highest_co2e"
    ) == [("A", "C", Decimal(high))]
