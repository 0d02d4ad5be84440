"""Tests for source mixing by systematic sampling."""

import math
import random
from collections import Counter

import pytest

from carbonloom.llm.mixing import mix_sources, named_weights, plan_mix, cyclic_weights
from carbonloom.llm.queries import systematic_mix
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    assert_native_plan,
    with_clashing_columns,
    split_words,
)

SCHEMA = "doc_id bigint, source string, text string"


def reference_targets(sizes):
    """Allocate target word counts by weight, redistributing the excess until none exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = [name for name in names if name not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped


def test_query_meets_targets_within_one_document(spark, tmp_path):
    rng = random.Random(1)
    counts = {"hot": 900, "B": 3, "a": 150, "": 40, "\uffee": 70, "😀": 200, None: 120}
    texts = [
        (name, "w " * rng.randrange(60)) for name, n in counts.items() for _ in range(n)
    ]
    texts += (
        [("hot", "same text")] * 700
        + [("blank", None)]
        + [("odd", t) for t in EDGE_CASE_TEXTS]
    )
    rows = [(id, *row) for id, row in enumerate(texts)]
    make_df(spark, SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)

    result_df = systematic_mix(spark, str(tmp_path))
    actual = collect_sorted_rows(result_df)
    sampled_sizes = Counter()
    assert len(actual) == len(rows)
    for (id, source, text), (*doc_stats, sampled_words, copies, _) in zip(rows, actual):
        assert doc_stats == [
            id,
            len(split_words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        ]
        rate = targets[source] / max(sizes[source], 1)
        assert math.floor(rate) <= copies <= math.ceil(rate) <= 3
        sampled_sizes[source] += sampled_words
    assert all(
        abs(sampled_sizes[source] - target) < 60 for source, target in targets.items()
    )
    assert_native_plan(result_df)


def test_sampling_is_deterministic_and_varies_by_seed(spark):
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "'a b' AS text"
    )

    def collect_copy_counts(df, seed):
        plan = plan_mix(df, named_weights({"0": 3, "1": 1}), share=0.5, seed=seed)
        return collect_sorted_rows(plan, "source", "doc_id", "copies")

    baseline = collect_copy_counts(docs, 1)
    assert (
        baseline
        == collect_copy_counts(docs.repartition(5), 1)
        != collect_copy_counts(docs, 2)
    )
    assert [
        sum(row[2] for row in baseline if row[0] == source) for source in "012"
    ] == [225, 75, 0]


def test_handles_null_and_duplicate_ids_long_texts_clashing_columns_and_empty_input(
    spark,
):
    rows = [
        (None, None, "a"),
        (1, None, "b"),
        (1, None, "b"),
        (2, "long", "w " * 300_000),
    ]
    docs = make_df(spark, SCHEMA, rows)
    mixed_df = mix_sources(with_clashing_columns(docs), cyclic_weights([1]), share=3.0)
    assert collect_sorted_rows(mixed_df, "doc_id", "copy") == [
        *((1, copy) for copy in (0, 0, 1, 1, 2, 2)),
        *((id, copy) for id in (2, None) for copy in range(3)),
    ]
    assert_columns_preserved(mixed_df)
    assert mix_sources(docs.limit(0), cyclic_weights([1])).isEmpty()
