"""Near-duplicate detection with SetSketch LSH, a likelihood filter and exact Jaccard verification.

1. Documents are deduplicated by shingle set, so exact duplicates add no further cost.
2. In each band, the leader of a bucket is its minimum ``doc_id``. Documents with the same leader
   form a group, in which two members are a candidate pair if they collide in a band.
3. Groups are split into blocks. Each task compares the members of one block and emits the minimum
   reachable ``doc_id`` for each, rather than every matching pair.
4. In a group with several blocks, most members now belong to one component. Only members outside
   it are compared with all the others, one pair of blocks at a time. No candidate is missed.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from carbonloom.llm.rows import unwrap, wrap
from carbonloom.llm.set_sketch import NUM_REGISTERS, estimate_jaccard, sketch_sets
from carbonloom.llm.tasks import (
    count_sorted,
    from_binary,
    sizes_to_offsets,
    concat_ranges,
    chunk_texts,
    limit_arrow_batch_size,
)
from carbonloom.llm.tiles import replicate_to_tiles, get_tile_pairs
from carbonloom.llm.words import HASH_STRIDE, mix_bits, split_words
from carbonloom.operators.components import connected_components
from carbonloom.operators.keys import aggregate, first_per_key, join_nullsafe
from carbonloom.runtime import materialize, staged

# Maximum probability that a pair exactly at the threshold collides in no band.
_FALSE_NEGATIVE_RATE = 1e-5

# A pair is verified unless its estimate lies this many standard errors below the threshold.
_SAFETY_MARGIN = 5

# The bands in which a document collides with its leader must fit in one bigint bitmask.
_MAX_BANDS = 63


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``shingle_words``-word shingles reach ``percent`` Jaccard similarity.

    ``block_docs`` and ``block_shingles`` are approximate limits on the documents and shingles per
    block. They bound task memory and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    block_docs: int = 512
    block_shingles: int = 2**20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 20 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 20 to 100 percent"
            )

    def banding(self) -> tuple[int, int]:
        """Return the most selective band count and width that meet the false negative rate."""
        layouts = (
            (min(NUM_REGISTERS // width, _MAX_BANDS), width)
            for width in range(32, 0, -1)
        )
        return next(
            (n, w)
            for n, w in layouts
            if (1 - (self.percent / 100) ** w) ** n <= _FALSE_NEGATIVE_RATE
        )

    def least_estimate(self) -> float:
        threshold = self.percent / 100
        return (
            threshold
            - _SAFETY_MARGIN * math.sqrt(threshold * (1 - threshold) / NUM_REGISTERS)
            - 0.01
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = split_words(texts)
    # Zero-pad between texts so that shingles do not cross text boundaries.
    offsets = sizes_to_offsets(words.per_text + width - 1)
    padded = np.zeros(offsets[-1] + width - 1, np.uint64)
    padded[concat_ranges(offsets[:-1], words.per_text)] = words.hashes()
    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        shingles *= HASH_STRIDE
        shingles += padded[shift:][: len(shingles)]
    mix_bits(shingles)
    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    return [
        count_sorted(np.sort(shingles[i : i + n]))[0] for i, n in zip(offsets, counts)
    ]


def _compute_sketches(docs: DataFrame, width: int) -> DataFrame:
    @arrow_udf("n_shingles bigint, fingerprint binary, registers binary")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        sizes, fingerprints, registers = [], [], []
        for chunk in chunk_texts(texts):
            sets = shingle_sets(chunk, width)
            sizes += map(len, sets)
            fingerprints += map(xxhash.xxh3_128_digest, sets)
            registers += map(
                bytes, sketch_sets(np.concatenate(sets), sizes[-len(sets) :])
            )
        names = ["n_shingles", "fingerprint", "registers"]
        return pa.StructArray.from_arrays([sizes, fingerprints, registers], names)

    return docs.select("doc_id", sketch_texts("text").alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _compute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Compute shingles for ``candidates`` only; all shingles would be twice the corpus size."""

    @arrow_udf("fingerprint binary, shingles binary")
    def shingle_texts(texts: pa.Array) -> pa.Array:
        sets = [
            hashes.tobytes()
            for chunk in chunk_texts(texts)
            for hashes in shingle_sets(chunk, width)
        ]
        fingerprints = list(map(xxhash.xxh3_128_digest, sets))
        return pa.StructArray.from_arrays(
            [fingerprints, sets], ["fingerprint", "shingles"]
        )

    # Mark the UDF nondeterministic so that it is not re-evaluated by the filter below, which
    # disambiguates rows with the same id.
    shingles_col = shingle_texts.asNondeterministic()("text").alias("own")
    return (
        docs.join(candidates, "doc_id")
        .select("doc_id", "fingerprint", "registers", shingles_col)
        .filter("own.fingerprint = fingerprint")
        .select("doc_id", "registers", "own.shingles")
    )


def _find_candidate_groups(
    unique_sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``leader``, ``doc_id``, ``n_shingles`` and a bitmask of their colliding ``bands``."""
    num_bands, width = config.banding()
    keys = (
        f"xxhash64({i}, substr(registers, {i * width + 1}, {width}))"
        for i in range(num_bands)
    )
    banded = unique_sketches.selectExpr(
        "doc_id",
        "n_shingles",
        f"posexplode(array({', '.join(keys)})) AS (band, bucket)",
    )
    buckets = aggregate(
        banded, ["bucket"], "min(doc_id) AS leader", "count(*) AS members"
    )
    collisions = join_nullsafe(banded, buckets.filter("members > 1"), ["bucket"])
    return aggregate(
        collisions,
        ["leader", "doc_id"],
        "max(n_shingles) AS n_shingles",
        "bit_or(shiftleft(1L, band)) AS bands",
    )


def _link_tile(members: pa.Table, tile: dict, config: SimilarityConfig) -> pa.Table:
    """Verify a tile's candidate pairs and merge matches, skipping pairs already connected."""
    initial_component = members["component"].to_numpy()
    bands = members["bands"].to_numpy()
    registers = from_binary(members["registers"], np.uint8)[0].reshape(
        -1, NUM_REGISTERS
    )
    shingles, sizes = from_binary(members["shingles"], np.uint64)

    left, right, is_candidate = get_tile_pairs(members["block"].to_numpy(), tile)
    is_candidate &= (bands[left, None] & bands[right] != 0) & (
        initial_component[left, None] != initial_component[right]
    )
    smaller, larger = (
        op.outer(sizes[left], sizes[right]) for op in (np.minimum, np.maximum)
    )
    rows, columns = np.nonzero(
        is_candidate & (100 * smaller >= config.percent * larger)
    )
    src_indices = left[rows]
    dst_indices = right[columns]

    is_likely = np.zeros(len(src_indices), dtype=bool)
    for start in range(0, len(src_indices), 4096):
        src = src_indices[start : start + 4096]
        dst = dst_indices[start : start + 4096]
        src_regs = registers[src]
        dst_regs = registers[dst]
        num_greater = (src_regs > dst_regs).sum(axis=1)
        num_less = (src_regs < dst_regs).sum(axis=1)
        estimates = estimate_jaccard(num_greater, num_less, sizes[src], sizes[dst])
        is_likely[start : start + 4096] = estimates >= config.least_estimate()
    src_indices, counts = count_sorted(src_indices[is_likely])

    component = initial_component.copy()
    offsets = sizes_to_offsets(sizes)
    codes = (
        pa.array(shingles[: len(src_indices) and None])
        .dictionary_encode()
        .indices.to_numpy()
    )
    last_seen_in = np.full(len(codes), -1)
    for src, candidates in zip(
        src_indices, np.split(dst_indices[is_likely], counts.cumsum())
    ):
        candidates = candidates[component[candidates] != component[src]]
        last_seen_in[codes[offsets[src] : offsets[src + 1]]] = src
        in_src = (
            last_seen_in[codes[concat_ranges(offsets[candidates], sizes[candidates])]]
            == src
        )
        overlap = np.add.reduceat(
            in_src, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        is_match = 100 * overlap >= config.percent * (
            sizes[src] + sizes[candidates] - overlap
        )
        to_merge = component[[src, *candidates[is_match]]]
        component[np.isin(component, to_merge)] = to_merge.min()
    changed = component != initial_component
    return pa.table(
        {"doc_id": initial_component[changed], "reached": component[changed]}
    )


def _compare_tiles(
    tiles: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def link_members(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        return _link_tile(members, key[1].as_py(), config)

    members = tiles.select("leader", "tile", "block", "doc_id", "component", "bands")
    by_tile = join_nullsafe(members, sets, ["doc_id"]).groupBy("leader", "tile")
    return materialize(
        by_tile.applyInArrow(link_members, "doc_id bigint, reached bigint")
    )


def _find_connected_components(
    docs: DataFrame, unique_sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id`` and its component (``reached``) for documents connected to a smaller id."""
    groups = materialize(_find_candidate_groups(unique_sketches, config))
    candidates = unique_sketches.join(groups.select("doc_id").distinct(), "doc_id")
    with staged(
        docs.sparkSession, _compute_shingle_sets(docs, candidates, config.shingle_words)
    ) as sets:
        return _link_groups(groups, sets, config)


def _link_groups(
    groups: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare within each block, then across blocks for members that are not yet connected."""
    load_expr = (
        f"greatest(count(*) / {config.block_docs}, "
        f"sum(n_shingles) / {config.block_shingles}) AS load"
    )
    loads = materialize(aggregate(groups, ["leader"], load_expr).filter("load > 1"))
    blocks = join_nullsafe(groups, loads, ["leader"], "left").selectExpr(
        "*",
        "doc_id AS component",
        "coalesce(pmod(xxhash64(doc_id), ceil(load)), 0) AS block",
    )
    diagonal = blocks.selectExpr("*", "struct(block AS low, block AS high) AS tile")
    components = connected_components(_compare_tiles(diagonal, sets, config)).toDF(
        "doc_id", "reached"
    )
    if loads.isEmpty():
        return components

    large_groups = join_nullsafe(
        join_nullsafe(groups, loads, ["leader"]), components, ["doc_id"], "left"
    )
    large_groups = materialize(
        large_groups.selectExpr("*", "coalesce(reached, doc_id) AS component")
    )
    largest_components = aggregate(
        aggregate(large_groups, ["leader", "component"], load_expr),
        ["leader"],
        "max(struct(load, component)).component AS core",
        "ceil(max(load)) AS core_blocks",
        "if(count(*) > 1, ceil(sum(load) - max(load)), 0) AS open_blocks",
    ).filter("open_blocks > 0")
    block_expr = """if(component = core, open_blocks + pmod(xxhash64(doc_id), core_blocks),
        pmod(xxhash64(doc_id), open_blocks)) AS block"""
    blocks = join_nullsafe(
        large_groups, materialize(largest_components), ["leader"]
    ).selectExpr("*", block_expr)
    tiles = replicate_to_tiles(
        blocks, "open_blocks + if(component = core, 0, core_blocks)"
    )
    # These edges connect whole components, so only the component roots need to be traversed.
    merged = connected_components(_compare_tiles(tiles, sets, config)).toDF(
        "reached", "root"
    )
    members = join_nullsafe(components, merged, ["reached"], "left")
    return members.selectExpr("doc_id", "coalesce(root, reached) AS reached").union(
        merged
    )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and that document is
    kept. Words are split on ASCII whitespace, with A-Z lowercased. Null texts and texts without
    words have no shingles; these and rows with a null id match nothing and are kept. Rows with the
    same id count as one document. Other columns are ignored. Empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    sketches = materialize(_compute_sketches(docs, config.shingle_words))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_sketches = materialize(
        first_per_key(valid_sketches, ["fingerprint"], ["doc_id"])
    )
    components = unique_sketches.join(
        _find_connected_components(docs, unique_sketches, config), "doc_id", "left"
    ).selectExpr("fingerprint", "coalesce(reached, doc_id) AS smallest")
    component_expr = "nvl2(doc_id, nvl(smallest, doc_id), NULL) AS component_id"
    return (
        join_nullsafe(sketches, components, ["fingerprint"], "left")
        .selectExpr("doc_id", "n_shingles", component_expr)
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all columns, deduplicated by id."""
    duplicate_ids = (
        find_near_duplicates(docs, config).filter("NOT kept").select("doc_id")
    )
    rows = wrap(docs, doc_id="doc_id").join(
        materialize(duplicate_ids), "doc_id", "left_anti"
    )
    row_number = (
        "row_number() OVER (PARTITION BY doc_id ORDER BY xxhash64(row.text)) AS turn"
    )
    return unwrap(rows.selectExpr("*", row_number).filter("turn = 1 OR doc_id IS NULL"))
