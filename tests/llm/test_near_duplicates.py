"""Tests for SetSketch, and for near-duplicate grouping against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from carbonloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from carbonloom.llm.set_sketch import estimate_jaccard, merge_sketches, sketch_sets
from carbonloom.llm.words import split_words
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    split_lowercase_words,
    generate_text,
    reference_components,
    with_clashing_columns,
)


def build_sketches(*sets):
    return sketch_sets(np.concatenate(sets), [len(elements) for elements in sets])


def reference_duplicate_groups(texts, shingle_size, threshold_pct):
    def build_shingles(words):
        starts = range(max(len(words) - shingle_size + 1, 1))
        return {tuple(words[start : start + shingle_size]) for start in starts} - {()}

    shingle_sets = [build_shingles(split_lowercase_words(text)) for text in texts]
    edges = (
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    )
    roots = reference_components(range(len(texts)), edges)
    return [(id, len(shingle_sets[id]), root, id == root) for id, root in roots.items()]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_word_hashes_are_consistent_and_do_not_collide():
    rng = random.Random(1)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [
        "".join(rng.choices("aAb\0é \n", [9, 9, 1, 1, 1, 1, 1], k=400))
        for _ in range(200)
    ]
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_lowercase_words(text)]
    assert words.per_text.tolist() == [
        len(split_lowercase_words(text)) for text in texts
    ]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_sketches_are_mergeable_and_independent_of_batching():
    elements = np.random.default_rng(1).integers(2**64, size=5000, dtype=np.uint64)
    left, right, union, singleton, empty = build_sketches(
        elements[:3000], elements[2000:], elements, elements[:1], elements[:0]
    )
    assert (merge_sketches(left, right) == union).all()
    assert (
        (build_sketches(elements[:1])[0] == singleton).all()
        and singleton.all()
        and not empty.any()
    )


@pytest.mark.parametrize(
    "only_one, shared, only_other", [(1, 8, 1), (0, 850, 150), (900, 100, 0)]
)
def test_jaccard_estimates_are_unbiased_and_within_minhash_error(
    only_one, shared, only_other
):
    union_size = only_one + shared + only_other
    trials = np.random.default_rng(2).integers(
        2**64, size=(300, union_size), dtype=np.uint64
    )
    left = build_sketches(*trials[:, : only_one + shared])
    right = build_sketches(*trials[:, only_one:])
    sizes = np.full(300, only_one + shared), np.full(300, shared + only_other)
    estimates = estimate_jaccard(
        (left > right).sum(axis=1), (left < right).sum(axis=1), *sizes
    )
    expected = shared / union_size
    assert estimates.mean() == pytest.approx(expected, abs=0.006)
    assert estimates.std() < 1.1 * np.sqrt(expected * (1 - expected) / left.shape[1])


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 85), SimilarityConfig(block_docs=16, block_shingles=1500)],
)
def test_groups_match_brute_force(spark, similarity):
    rng = random.Random(3)
    hot_text = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 200)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    unique_words = [f"w{n}" for n in range(102)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "one two",
        "é É",
        "é é",
        *edit_chain,
        *[hot_text] * 40,
    ]
    texts += [apply_random_edits(rng, hot_text, rng.randint(1, 7)) for _ in range(150)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-30:]]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:87]),
        " ".join(unique_words[16:]),
    ]
    texts += [generate_text(rng, rng.randint(1, 80)) for _ in range(60)]
    rng.shuffle(texts)
    actual = collect_sorted_rows(
        find_near_duplicates(documents(spark, texts), similarity)
    )
    assert actual == reference_duplicate_groups(
        texts, similarity.shingle_words, similarity.percent
    )


def test_compares_long_texts_without_truncation(spark):
    rng = random.Random(4)
    prefix = generate_text(rng, 30_000)
    body = generate_text(rng, 90_000)
    texts = [
        f"{prefix} {body}",
        f"{prefix} {generate_text(rng, 90_000)}",
        f"{prefix[9000:]} {body}",
    ]
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, texts))
    ) == reference_duplicate_groups(texts, 5, 80)


def test_handles_null_and_duplicate_ids_clashing_columns_and_empty_input(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "A  b"), (3, None), (4, None)]
    docs = make_df(spark, "doc_id bigint, text string", rows)
    deduplicated_df = drop_near_duplicates(with_clashing_columns(docs))
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(1,), (3,), (4,), (None,)]
    assert_columns_preserved(deduplicated_df)
    assert find_near_duplicates(docs.limit(0)).isEmpty()
