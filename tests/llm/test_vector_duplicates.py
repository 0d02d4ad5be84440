"""Tests for the pivot index, compared with brute-force cosine similarity."""

import numpy as np
import pytest

from carbonloom.llm.vector_duplicates import (
    PivotIndex,
    find_vector_duplicates,
    measure_link_recall,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import reference_components, with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_vectors_and_links(spark, matrix):
    embeddings = matrix.astype(np.float32).astype(float)
    adjacency = normalize(embeddings) @ normalize(embeddings).T >= 0.9
    np.fill_diagonal(adjacency, False)
    return make_df(spark, SCHEMA, list(enumerate(embeddings.tolist()))), adjacency


def test_finds_links_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base = normalize(rng.normal(size=(3000, 64)))
    near = make_vectors_at_cosine(rng, base[:600], 0.901)
    far = make_vectors_at_cosine(rng, base[600:900], 0.899)
    vectors, adjacency = make_vectors_and_links(spark, np.vstack([base, 7 * near, far]))
    result_df = find_vector_duplicates(vectors)
    link_counts = np.array(
        [count for _, count in collect_sorted_rows(result_df, "vec_id", "n_links")]
    )
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() / adjacency.sum() >= 0.97
    assert measure_link_recall(vectors, result_df, probes=4000) == pytest.approx(
        link_counts.sum() / adjacency.sum()
    )


def test_dense_cluster_link_counts_are_exact_across_blocks(spark):
    rng = np.random.default_rng(2)
    base = normalize(rng.normal(size=(400, 32)))
    cluster = make_vectors_at_cosine(
        rng, np.repeat(base[:1], 250, axis=0), rng.uniform(0.93, 0.999, (250, 1))
    )
    chain = [base[1:2]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.94))
    matrix = rng.permutation(
        np.vstack([base, cluster, *chain, np.repeat(cluster[:2], 30, axis=0)])
    )
    vectors, adjacency = make_vectors_and_links(spark, matrix)
    roots = reference_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert collect_sorted_rows(
        find_vector_duplicates(vectors, PivotIndex(block_rows=64))
    ) == [(id, adjacency[id].sum(), root, id == root) for id, root in roots.items()]


def test_handles_edge_case_vectors_duplicate_rows_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [3e38, 3e38]),
        (21, [1e-40, 1e-40]),
        (22, [-1.0, -1.0]),
        (23, [1.0, 1.0, 0.0]),
    ]
    rows += [(24, [1.0] * 5000), (24, [1.0] * 5000), (None, [1.0, 1.0])]
    assert collect_sorted_rows(
        find_vector_duplicates(with_clashing_columns(make_df(spark, SCHEMA, rows)))
    ) == [
        *((id, 0, id, True) for id in range(12)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
        (24, 1, 24, True),
        (24, 1, 24, True),
        (None, 0, None, True),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    result_df = find_vector_duplicates(make_df(spark, SCHEMA, rows))
    assert collect_sorted_rows(result_df) == [(1, 0, 1, True)][: len(rows)]
