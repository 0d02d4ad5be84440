"""Tests for the label model and the classifier trained on its labels. Corrupted texts are synthetic."""

import random

import numpy as np
import pytest

from carbonloom.llm.label_model import fit_defect_model, fit_label_model
from carbonloom.llm.quality_classifier import fit_quality_model, score_quality
from carbonloom.llm.queries import weak_label_quality
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)

TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "### "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:4] for _ in range(30)),
]


def make_labelled_texts(seed, count):
    rng = random.Random(seed)
    texts = [
        generate_text(rng, rng.randint(30, 200), rng.choice(["en", "fr"]))
        for _ in range(count)
    ]
    return [
        (text, True) if n % 5 else (rng.choice(TEXT_CORRUPTIONS)(text), False)
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a quality model on a corpus where a third of the rows duplicate one corrupted text."""
    texts = [text for text, _ in make_labelled_texts(1, 400)]
    return fit_quality_model(documents(spark, texts + texts[:1] * 200))


@pytest.mark.parametrize("symmetric", [False, True])
def test_label_model_recovers_accuracies_without_ground_truth(symmetric):
    rng = np.random.default_rng(1)
    sensitivity = np.array([0.95, 0.9, 0.7, 0.6, 0.8])
    specificity = sensitivity if symmetric else sensitivity[::-1]
    labels = rng.random((40_000, 1)) < (0.5 if symmetric else 0.7)
    is_positive = rng.random((40_000, 5)) < np.where(
        labels, sensitivity, 1 - specificity
    )
    votes = np.where(is_positive, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    label_model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), symmetric=symmetric
    )
    assert label_model.sensitivity == pytest.approx(sensitivity, abs=0.02)
    assert label_model.specificity == pytest.approx(specificity, abs=0.02)
    model_preds = label_model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) > 0
    assert np.mean(model_preds == labels[:, 0]) > np.mean(
        majority_preds == labels[:, 0]
    )


def test_defect_model_detects_all_defect_types_and_downweights_noisy_labeller():
    rng = np.random.default_rng(2)
    defect_types = rng.choice(3, 40_000, p=[0.85, 0.1, 0.05])
    detected_by = np.array(
        [[0, 0, 0, 0, 0, 0, 0], [1, 1, 1, 0, 0, 0, 0], [0, 0, 0, 1, 1, 1, 0]]
    )
    false_alarm_rates = np.array([0.01] * 6 + [0.2])
    is_flagged = rng.random((40_000, 7)) < np.where(
        detected_by[defect_types], 0.95, false_alarm_rates
    )
    votes = np.where(is_flagged, -1, 1)
    defect_model = fit_defect_model(*np.unique(votes, axis=0, return_counts=True))
    assert defect_model.sensitivity == pytest.approx(1 - false_alarm_rates, abs=0.02)
    assert (
        defect_model.specificity[0]
        > defect_model.specificity[3]
        > defect_model.specificity[6]
    )
    assert np.mean((defect_model.posterior(votes) > 0.5) == (defect_types == 0)) > 0.99


def test_classifies_held_out_texts(spark, model):
    texts, labels = zip(*make_labelled_texts(2, 200))
    actual = collect_sorted_rows(
        score_quality(documents(spark, texts), model), "doc_id", "kept"
    )
    assert np.mean([kept == label for (_, kept), label in zip(actual, labels)]) >= 0.99


def test_query_matches_unseen_ground_truth_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    actual = collect_sorted_rows(
        weak_label_quality(spark, data_dir).join(labels, "doc_id"), "quality", "kept"
    )
    assert np.mean([kept == quality for quality, kept in actual]) > 0.99
    assert np.mean([kept for quality, kept in actual if quality]) > 0.99


def test_scores_edge_cases_and_long_texts(spark, model):
    clean = generate_text(random.Random(3), 100_000)
    texts = [*EDGE_CASE_TEXTS, clean, clean[:20_000] + TEXT_CORRUPTIONS[0](clean)]
    actual = collect_sorted_rows(
        score_quality(documents(spark, texts), model), "doc_id", "quality_score", "kept"
    )
    assert [row[1:] for row in actual[:3]] == [(0, False)] * 3
    assert all(0 <= score <= 1 for _, score, _ in actual)
    assert [kept for *_, kept in actual[-2:]] == [True, False]


def test_handles_null_and_duplicate_ids_clashing_columns_and_empty_input(spark):
    docs = make_df(
        spark, "doc_id bigint, text string", [(None, None), (1, "a b"), (1, "a b")]
    )
    scored_df = score_quality(with_clashing_columns(docs))
    assert collect_sorted_rows(scored_df, "doc_id", "kept") == [
        (1, True),
        (1, True),
        (None, False),
    ]
    assert_columns_preserved(scored_df, "kept")
    assert score_quality(docs.limit(0)).isEmpty()
