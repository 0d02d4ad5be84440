"""Tests for the hidden Markov language model against path enumeration and reference counts."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from carbonloom.llm.lm_scoring import (
    TrainingConfig,
    fit_language_model,
    score_corpus,
    score_texts,
)
from carbonloom.llm.markov import Markov, add_expected_counts, log10_likelihoods
from carbonloom.llm.queries import hidden_markov_scores
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    split_lowercase_words,
    generate_text,
    with_clashing_columns,
)

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def reference_base_scores(texts, is_training):
    tokens_by_id = {id: [*split_lowercase_words(text), None] for id, text in texts}
    counts = Counter(
        token
        for id, tokens in tokens_by_id.items()
        if is_training(id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokens
                ),
                rel=1e-9,
            ),
        )
        for id, tokens in sorted(tokens_by_id.items())
    ]


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(1)
    model = Markov(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )
    sequences = [rng.integers(4, size=size) for size in (3, 1, 6, 3, 5)]
    likelihoods = []
    expected_counts = Markov(*map(np.zeros_like, model))
    for symbols in sequences:
        paths = [np.array(path) for path in product(range(3), repeat=len(symbols))]
        path_indices = [
            (path[0], (path[:-1], path[1:]), (path, symbols)) for path in paths
        ]
        probs = [
            math.prod(table[idx].prod() for table, idx in zip(model, indices))
            for indices in path_indices
        ]
        likelihoods.append(sum(probs))
        for indices, prob in zip(path_indices, probs):
            for table, idx in zip(expected_counts, indices):
                np.add.at(table, idx, prob / likelihoods[-1])

    flat_symbols = np.concatenate(sequences)
    sizes = np.array([len(seq) for seq in sequences])
    assert log10_likelihoods(model, flat_symbols, sizes) == pytest.approx(
        np.log10(likelihoods)
    )
    counts = Markov(*map(np.zeros_like, model))
    add_expected_counts(model, flat_symbols, sizes, counts)
    assert all(
        np.allclose(actual, expected)
        for actual, expected in zip(counts, expected_counts)
    )


def test_query_matches_reference_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    actual = collect_sorted_rows(
        hidden_markov_scores(spark, data_dir), *BASE_COLUMNS, "held_out", "score"
    )
    texts = zip(table["doc_id"], table["text"])
    assert [row[:5] for row in actual] == reference_base_scores(
        texts, lambda id: zlib.crc32(b"%d" % id) % 10
    )
    held_out = [row for row in actual if row[5]]
    gain_per_token = sum(row[6] - row[4] for row in held_out) / sum(
        row[1] for row in held_out
    )
    assert gain_per_token > 0.1


def test_counts_are_exact_for_rare_words_edge_cases_and_long_texts(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_text(rng, 100_000),
        *(generate_text(rng, 50) for _ in range(30)),
    ]
    scored_df = score_corpus(
        documents(spark, texts), "doc_id % 3 > 0", TrainingConfig(passes=1, symbols=50)
    )
    actual = collect_sorted_rows(scored_df, *BASE_COLUMNS, "score")
    assert [row[:5] for row in actual] == reference_base_scores(
        enumerate(texts), lambda id: id % 3
    )
    assert all(row[5] == pytest.approx(row[4], rel=0.5) for row in actual)


def test_coherent_texts_score_higher_and_total_probability_is_below_one(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(topic, k=20)) for topic in ["abc", "xyz"] * 100] + [
        "p q",
        "q",
    ]
    model = fit_language_model(
        documents(spark, texts), TrainingConfig(states=2, passes=6, symbols=8)
    )
    short_texts = ["", *"abcxyzpq", "unseen"]
    eval_df = documents(spark, ["a b c a x y z x", "a x b y c z a x", *short_texts])
    coherent, shuffled, *rest = collect_sorted_rows(
        score_texts(eval_df, model), "doc_id", "base_score", "score"
    )
    assert coherent[1] == pytest.approx(shuffled[1]) and coherent[2] > shuffled[2] + 3
    scores = dict(zip(short_texts, (score for *_, score in rest)))
    assert sum(10**score for score in scores.values()) < 1
    assert 10 ** (scores["q"] - scores["unseen"]) == pytest.approx(2.1 / 0.1)


def test_handles_empty_training_set_duplicate_rows_clashing_columns_and_empty_input(
    spark,
):
    docs = make_df(
        spark, "doc_id bigint, text string", [(None, None), (1, "a b"), (1, "a b")]
    )
    scored_df = score_corpus(
        with_clashing_columns(docs), "doc_id > 5", TrainingConfig(passes=1)
    )
    assert collect_sorted_rows(scored_df, *BASE_COLUMNS) == [
        (1, 3, 0, 0, 0),
        (1, 3, 0, 0, 0),
        (None, 1, 0, 0, 0),
    ]
    assert_columns_preserved(scored_df, "score")
    assert score_corpus(docs.limit(0), "true", TrainingConfig(passes=1)).isEmpty()
