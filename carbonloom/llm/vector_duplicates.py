"""Near-duplicate vectors through a pivot-permutation index.

After Chávez et al., "Effective Proximity Retrieval by Ordering Permutations" (2008), and Tellez et
al., "Succinct Nearest Neighbor Search" (2013). A vector is described by its nearest pivots, in
order, and entered in the inverted list of each. Two vectors are candidates if they share enough
pivots, and are linked if their exact cosine reaches the threshold.

A pair is judged in one list only: that of the first shared pivot in the order of the smaller id. So
links can be counted inside the tasks, and never have to be listed.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from carbonloom.llm.tasks import (
    Batches,
    chunk_by_size,
    concat_ranges,
    sum_over_partitions,
)
from carbonloom.llm.tiles import replicate_to_tiles, min_reachable_ids, get_tile_pairs
from carbonloom.operators.components import connected_components
from carbonloom.operators.keys import aggregate, join_nullsafe
from carbonloom.runtime import materialize

_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> abs(x) < double('infinity'))"""

# The most entries in any one matrix of products or of gathered vectors.
_MAX_MATRIX_CELLS = 2**20


@dataclass(frozen=True)
class PivotIndex:
    """How vectors are indexed and when they are linked.

    The pivots are sampled from the data: ``8 * sqrt(rows)`` of them, and ``max_pivots`` at most.
    A list is compared in blocks of about ``block_rows``, which has no effect on the result.
    """

    threshold: float = 0.9
    nearest: int = 12
    least_shared: int = 2
    max_pivots: int = 2**14
    block_rows: int = 1024


def _to_scaled_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows, cut or padded to ``width``, and scaled by powers of two against overflow."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(initial=1), width or 0)))
    matrix.ravel()[
        concat_ranges(np.arange(len(sizes)) * matrix.shape[1], sizes)
    ] = vectors.flatten()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])[
        :, :width
    ]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    """At most ``size`` rows, the same every time. Few more than that leave the executors."""
    lot = "pmod(xxhash64('sample', vec_id), 1e12) / 1e12"
    share = (2 * size + 100) / max(vectors.count(), 1)
    return (
        vectors.filter(f"{lot} < {share!r}D").orderBy(expr(lot)).limit(size).toArrow()
    )


def _choose_pivots(vectors: DataFrame, index: PivotIndex) -> np.ndarray:
    """Sampled unit vectors, no two of them close.

    A crowd of near copies would otherwise supply many pivots, and its members would disagree on
    which of those are the nearest.
    """
    wanted = min(index.max_pivots, math.ceil(8 * math.sqrt(vectors.count())))
    sample = _sample_vectors(vectors, wanted)["embedding"].combine_chunks()
    pivots = _normalize_rows(_to_scaled_matrix(sample)).astype(np.float32)
    chosen = np.ones(len(pivots), dtype=bool)
    for part in chunk_by_size(np.full(len(pivots), len(pivots)), _MAX_MATRIX_CELLS):
        close = pivots[part] @ pivots.T >= index.threshold**2
        for at, near in enumerate(close, part.start):
            chosen[at] = not (near[:at] & chosen[:at]).any()
    return pivots[chosen]


def _with_permutations(
    vectors: DataFrame, pivots: np.ndarray, nearest: int
) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)
    count = min(nearest, len(pivots))

    @arrow_udf("array<int>")
    def permutation(embeddings: pa.Array) -> pa.Array:
        pivots, ranked = shared.value, []
        for part in chunk_by_size(
            np.full(len(embeddings), max(pivots.shape)), _MAX_MATRIX_CELLS
        ):
            distances = (
                -_to_scaled_matrix(embeddings[part], pivots.shape[1]).astype(np.float32)
                @ pivots.T
            )
            best = np.argpartition(distances, count - 1)[:, :count]
            order = np.take_along_axis(distances, best, axis=1).argsort(kind="stable")
            ranked.append(
                np.take_along_axis(best, order, axis=1).astype(np.int32).ravel()
            )
        offsets = np.arange(len(embeddings) + 1) * count
        return pa.ListArray.from_arrays(offsets, np.concatenate(ranked))

    return vectors.withColumn("permutation", permutation("embedding"))


def _compute_pivot_overlaps(
    own: np.ndarray, others: np.ndarray, pivot: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each pair: how many pivots it shares, and if ``own`` ranks one above ``pivot``."""
    holders = np.zeros(
        (max(own.max(initial=0), others.max(initial=0)) + 1, len(others)), np.uint8
    )
    holders[others, np.arange(len(others))[:, None]] = 1
    shared = np.zeros((len(own), len(others)), np.uint8)
    met_earlier = np.zeros(shared.shape, dtype=bool)
    for of_rank in own.T:
        here = of_rank == pivot
        met_earlier[here] = shared[here] > 0
        shared += holders[of_rank]
    return shared, met_earlier


def _link_tile(
    members: pa.Table, pivot: int, tile: dict, index: PivotIndex
) -> pa.Table:
    ids = members["vec_id"].to_numpy()
    copies = members["copies"].to_numpy()
    ranked = (
        members["permutation"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(ids), -1)
    )
    left, right, wanted = get_tile_pairs(members["block"].to_numpy(), tile)
    shared, left_earlier = _compute_pivot_overlaps(ranked[left], ranked[right], pivot)
    _, right_earlier = _compute_pivot_overlaps(ranked[right], ranked[left], pivot)
    wanted &= shared >= min(index.least_shared, ranked.shape[1])
    wanted &= ~np.where(ids[left, None] < ids[right], left_earlier, right_earlier.T)
    rows, columns = np.nonzero(wanted)
    one, other = left[rows], right[columns]

    matrix = _to_scaled_matrix(members["embedding"].combine_chunks())
    norms = np.linalg.norm(matrix, axis=1)
    products = np.zeros(len(one))
    for part in chunk_by_size(
        np.full(len(one), matrix.shape[1]), _MAX_MATRIX_CELLS // 16
    ):
        products[part] = np.einsum("ij,ij->i", matrix[one[part]], matrix[other[part]])
    linked = products / (norms[one] * norms[other]) >= index.threshold
    one, other = one[linked], other[linked]

    links = np.bincount(np.r_[one, other], copies[np.r_[other, one]], len(ids)).astype(
        np.int64
    )
    found = {
        "vec_id": ids,
        "reached": min_reachable_ids(ids, one, other),
        "links": links,
    }
    return pa.table({name: values[links > 0] for name, values in found.items()})


def _find_links(indexed: DataFrame, index: PivotIndex) -> DataFrame:
    """For each tile and linked member: its ``links`` there, and the smallest id ``reached``."""

    def link(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        return _link_tile(members, key[1].as_py(), key[2].as_py(), index)

    key = ["width", "pivot_no"]
    postings = indexed.selectExpr("*", "explode(permutation) AS pivot_no").drop(
        "digest"
    )
    lists = aggregate(postings, key, f"ceil(count(*) / {index.block_rows}) AS blocks")
    # Once stored, the few long lists have a measured size and can be sent to the postings.
    long_lists = materialize(lists.filter("blocks > 1"))
    blocks = (
        join_nullsafe(postings, long_lists, key, "left")
        .fillna(1, "blocks")
        .selectExpr("*", "pmod(xxhash64(vec_id), blocks) AS block")
    )
    by_tile = replicate_to_tiles(blocks).groupBy(*key, "tile")
    return by_tile.applyInArrow(link, "vec_id bigint, reached bigint, links bigint")


def find_vector_duplicates(
    vectors: DataFrame, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    The component is the smallest ``vec_id`` reachable by links, and that vector is kept. A vector
    that is null, empty or zero, holds a null or non-finite number, or has no id links with nothing
    and is kept. Vectors of different lengths never link. Equal vectors always do, repeated rows
    included, and are compared only once. Other columns are ignored, and no rows give no rows.
    """
    digest = "struct(xxhash64(embedding) AS low, xxhash64('high', embedding) AS high)"
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        f"if({_IS_VALID_VECTOR}, {digest}, NULL) AS digest",
    )
    distinct = materialize(
        aggregate(
            rows.filter("digest IS NOT NULL"),
            ["digest"],
            "min(vec_id) AS vec_id",
            "count(*) AS copies",
            "first(embedding) AS embedding",
            "size(first(embedding)) AS width",
        )
    )
    pivots = _choose_pivots(distinct, index)
    indexed = materialize(_with_permutations(distinct, pivots, index.nearest))
    links = materialize(_find_links(indexed, index))
    components = connected_components(links.select("vec_id", "reached")).toDF(
        "vec_id", "smallest"
    )
    classes = (
        distinct.join(
            aggregate(links, ["vec_id"], "sum(links) AS links"), "vec_id", "left"
        )
        .join(components, "vec_id", "left")
        .selectExpr(
            "digest",
            "nvl(links, 0) + copies - 1 AS links",
            "nvl(smallest, vec_id) AS smallest",
        )
    )
    return (
        join_nullsafe(rows, classes, ["digest"], "left")
        .selectExpr(
            "vec_id",
            "nvl(links, 0) AS n_links",
            "nvl(smallest, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def measure_link_recall(
    vectors: DataFrame, found: DataFrame, threshold: float = 0.9, probes: int = 2000
) -> float:
    """The share of the true links of ``probes`` sampled vectors that ``found`` has counted.

    The probes are compared with every vector by brute force. Without any true link it is 1.
    """
    usable = materialize(vectors.filter(_IS_VALID_VECTOR).select("vec_id", "embedding"))
    sample = _sample_vectors(
        usable.join(found.select("vec_id", "n_links"), "vec_id"), probes
    )
    asked = sample["embedding"].combine_chunks()
    widths = asked.value_lengths().to_numpy()
    directions = _normalize_rows(_to_scaled_matrix(asked))

    def count_links(batches: Batches, total: np.ndarray) -> None:
        for batch in batches:
            for part in chunk_by_size(
                np.full(len(batch), max(directions.shape)), _MAX_MATRIX_CELLS
            ):
                block = batch["embedding"][part]
                alike = block.value_lengths().to_numpy()[:, None] == widths
                matrix = _to_scaled_matrix(block, directions.shape[1])
                least = threshold * np.linalg.norm(matrix, axis=1, keepdims=True)
                total += np.count_nonzero(alike & (matrix @ directions.T >= least))

    true_links = sum_over_partitions(usable, count_links, 1)[0] - len(sample)
    return sum(sample["n_links"].to_pylist()) / true_links if true_links > 0 else 1.0
