"""Pack related documents into training windows using lexical retrieval.

Based on Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization"
(2023). Term statistics are computed over the whole corpus. Documents are then sharded by their
highest-weighted term, and each shard builds a BM25 inverted index. Each window starts with a seed
document and is filled with its top-ranked unused neighbours. A document that overflows is split and
seeds the next window, so only the last window of a shard needs padding.

The text is read twice and never shuffled; token ids and postings are shuffled once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, make_valid_utf8, octet_length

from carbonloom.llm.tasks import (
    Batches,
    PickleByValue,
    count_sorted,
    from_binary,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    sum_over_partitions,
    chunk_texts,
    to_binary,
    limit_arrow_batch_size,
)
from carbonloom.llm.tokens import Tokenizer
from carbonloom.llm.words import TERM_TABLE, count_per_text, split_words

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
_K1, _B = 1.2, 0.75

# Document frequencies are bucketed by the leading bits of each term's 32-bit hash.
_HASH_BITS = 20
_HASH_SHIFT = 32 - _HASH_BITS

_TOKENIZE_BATCH_SIZE = 2**20
_PIECE_SCHEMA = (
    "doc_id bigint, occurrence bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, token_ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Window size in tokens, end-of-document token id, and maximum query terms per seed document.

    ``shard_bytes`` and ``shard_docs`` are approximate per-shard limits on text size and documents.
    """

    window: int = 2048
    end_id: int = 1
    query_terms: int = 32
    shard_bytes: int = 2**23
    shard_docs: int = 2**14


@dataclass(frozen=True)
class _CorpusStats:
    frequencies: np.ndarray
    docs: int
    mean_words: float
    text_bytes: int


def _idf(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    return np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32)


def _build_postings(texts: pa.Array) -> tuple[np.ndarray, ...]:
    words = split_words(texts, TERM_TABLE)
    return count_per_text(words.owners(), words.hashes() >> 32)


def _compute_corpus_stats(docs: DataFrame) -> _CorpusStats:
    def count(batches: Batches, totals: np.ndarray) -> None:
        for chunk in (part for batch in batches for part in chunk_texts(batch["text"])):
            _, terms, term_freqs = _build_postings(chunk)
            np.add.at(totals, terms >> _HASH_SHIFT, 1.0)
            totals[-3:] += (
                len(chunk),
                term_freqs.sum(),
                pc.sum(pc.binary_length(chunk)).as_py(),
            )

    totals = sum_over_partitions(docs.select("text"), count, 2**_HASH_BITS + 3)
    count, num_words, text_bytes = totals[-3:].tolist()
    doc_freqs = np.minimum(totals[:-3], count).astype(np.float32)
    return _CorpusStats(
        doc_freqs, int(count), max(num_words, 1) / max(count, 1), int(text_bytes)
    )


def _extract_bm25_features(
    texts: pa.Array, idf: np.ndarray, mean_words: float
) -> list[pa.Array]:
    """Return each text's terms, their BM25 saturation quantized to 8 bits, and its top term."""
    text_idx, terms, tf = _build_postings(texts)
    sizes = np.bincount(text_idx, minlength=len(texts))
    length_norm = _K1 * (
        1 - _B + _B * np.bincount(text_idx, tf, len(texts)) / mean_words
    )
    impacts = np.ceil(255 * tf / (tf + np.repeat(length_norm, sizes))).astype(np.uint8)
    # Positive floats sort like their bit patterns, so pack the term into the low 32 bits for argmax.
    scores = tf.astype(np.float32) * idf[terms >> _HASH_SHIFT] ** 2
    top_terms = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_terms, text_idx, scores.view(np.int32).astype(np.int64) << 32 | terms
    )
    columns = to_binary(terms.astype(np.uint32), sizes), to_binary(impacts, sizes)
    return [*columns, pa.array(top_terms & 0xFFFFFFFF, mask=sizes == 0)]


class _BM25Index:
    """The BM25 inverted index of one shard."""

    def __init__(self, shard: pa.Table, idf: np.ndarray) -> None:
        terms, sizes = from_binary(shard["terms"], np.uint32)
        # Sort postings as 64-bit keys, with the term in the high half and the position in the low.
        postings = np.stack([np.arange(len(terms), dtype="<u4"), terms], axis=1)
        postings.view("<u8").ravel().sort()
        order = postings[:, 0].astype(np.intp)
        vocabulary, self.list_sizes = count_sorted(postings[:, 1])
        self.list_starts = sizes_to_offsets(self.list_sizes)
        # Zero out terms that occur in only one document, since they cannot match a neighbour.
        self.idf = idf.take(vocabulary >> _HASH_SHIFT) * (self.list_sizes > 1)
        self.impacts = from_binary(shard["impacts"], np.uint8)[0]
        self.docs = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes).take(order)
        self.weights = np.repeat(self.idf, self.list_sizes)
        self.weights *= self.impacts.take(order)

        self.bounds = sizes_to_offsets(sizes).tolist()
        self.lists = np.empty(len(terms), np.int32)
        self.lists[order] = np.repeat(
            np.arange(len(vocabulary), dtype=np.int32), self.list_sizes
        )

    def neighbours(
        self, seed_doc: int, unused: np.ndarray, query_terms: int
    ) -> Iterator[int]:
        """Yield unused documents matching any of the seed's top shared terms, best score first."""
        seed_slice = slice(self.bounds[seed_doc], self.bounds[seed_doc + 1])
        query = self.lists[seed_slice]
        if len(query) > query_terms:
            term_weights = self.idf.take(query) * self.impacts[seed_slice]
            query = query.take(term_weights.argpartition(-query_terms)[-query_terms:])
        hits = concat_ranges(self.list_starts.take(query), self.list_sizes.take(query))
        scores = np.bincount(self.docs[hits], self.weights[hits], len(unused)) * unused
        while scores[best := int(scores.argmax())] > 0:
            scores[best] = 0
            yield best


def _fill_windows(
    ids: list[int | None],
    token_counts: list[int],
    index: _BM25Index,
    config: PackingConfig,
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (document index, start, length, window, offset) for every piece in a shard."""
    unused = np.ones(len(ids), dtype=bool)
    remaining_docs = (doc for doc in range(len(ids)) if unused[doc])
    doc, packed_tokens, neighbours, seen_ids = next(remaining_docs), 0, iter(()), set()
    while doc is not None:
        unused[doc], start = False, 0
        while start < token_counts[doc]:
            window, offset = divmod(packed_tokens, config.window)
            if offset == 0:
                neighbours, seen_ids = (
                    index.neighbours(doc, unused, config.query_terms),
                    set(),
                )
            length = min(token_counts[doc] - start, config.window - offset)
            yield doc, start, length, window, offset
            start = start + length
            packed_tokens = packed_tokens + length
        # Skip duplicates: they rank highest, but in the same window only teach the model to copy.
        seen_ids.add(ids[doc])
        candidates = (
            other
            for other in neighbours
            if ids[other] is None or ids[other] not in seen_ids
        )
        doc = next(chain(candidates, remaining_docs), None)


def _sort_by_seed_order(shard: pa.Table) -> pa.Table:
    """Sort by occurrence number of each id, then topic, so duplicates follow all first occurrences."""
    sort_keys = [(name, "ascending") for name in ("topic", "doc_id", "token_ids")]
    order = pc.sort_indices(shard, sort_keys).to_numpy()
    _, id_counts = count_sorted(shard["doc_id"].fill_null(-1).to_numpy()[order])
    return shard.take(
        order[
            np.argsort(
                concat_ranges(np.zeros_like(id_counts), id_counts), kind="stable"
            )
        ]
    )


def _pack_shard(
    shard: pa.Table, shard_id: int, idf: np.ndarray, config: PackingConfig, dtype
) -> Batches:
    shard = _sort_by_seed_order(shard)
    raw_ids, sizes = from_binary(shard["token_ids"], dtype)
    token_ids = np.insert(raw_ids, sizes_to_offsets(sizes)[1:], config.end_id)
    sizes = sizes + 1
    plan = _fill_windows(
        shard["doc_id"].to_pylist(), sizes.tolist(), _BM25Index(shard, idf), config
    )
    pieces = np.array(list(plan))
    doc_offsets = sizes_to_offsets(sizes)
    for chunk in chunk_by_size(pieces[:, 2], 2**20):
        doc, start, length, window, offset = pieces[chunk].T.copy()
        token_slices = [
            token_ids[pos : pos + n] for pos, n in zip(doc_offsets[doc] + start, length)
        ]
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"].take(doc).combine_chunks(),
                "occurrence": (shard_id << 32) + doc,
                "start": start,
                "length": length,
                "doc_tokens": sizes[doc],
                "sequence_id": (shard_id << 32) + window,
                "offset": offset,
                "token_ids": to_binary(
                    np.concatenate(token_slices, dtype="<u4"), length
                ),
            }
        )


def pack_documents(
    docs: DataFrame, tokenizer_path: str | Path, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per document piece, with ``token_ids`` as little-endian 32-bit integers.

    A piece holds ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``, and
    is placed at ``offset`` in window ``sequence_id``. Every token is in exactly one piece; long
    texts span several windows. A null or empty text yields only the end token. Duplicate rows are
    each packed under their own ``occurrence``, in separate windows where possible. Score ties go to
    the earlier document in the shard. Other columns are ignored. Empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    sc = docs.sparkSession.sparkContext
    stats = _compute_corpus_stats(docs)
    mean_words = stats.mean_words
    total_docs = stats.docs
    num_shards = math.ceil(
        max(stats.text_bytes / config.shard_bytes, total_docs / config.shard_docs, 1)
    )
    doc_freqs_bc = sc.broadcast(stats.frequencies)
    idf_bc = sc.broadcast(_idf(stats.frequencies, total_docs))
    tokenizer = Tokenizer(tokenizer_path)
    tokenizer_bc = sc.broadcast(PickleByValue(tokenizer))
    dtype = tokenizer.id_type

    @arrow_udf(
        "token_ids binary, terms binary, impacts binary, topic bigint, crowd float"
    )
    def extract_features(texts: pa.Array) -> pa.Array:
        token_ids = list(
            map(tokenizer_bc.value.encode, chunk_texts(texts, _TOKENIZE_BATCH_SIZE))
        )
        features = [
            _extract_bm25_features(chunk, idf_bc.value, mean_words)
            for chunk in chunk_texts(texts)
        ]
        columns = [pa.concat_arrays(chunks) for chunks in (token_ids, *zip(*features))]
        topic_freqs = pa.array(doc_freqs_bc.value).take(
            pc.shift_right(columns[-1], _HASH_SHIFT)
        )
        names = ["token_ids", "terms", "impacts", "topic", "crowd"]
        return pa.StructArray.from_arrays(
            [*columns, topic_freqs.fill_null(total_docs)], names
        )

    def pack_group(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        shard = pa.Table.from_batches(batches)
        return _pack_shard(shard, key[0].as_py(), idf_bc.value, config, dtype)

    # Salt hot topics to limit skew. A term's document frequency (`crowd`) bounds its topic's size.
    # Topics that may exceed 1/8 of a shard, such as large duplicate groups, are split proportionally.
    shard_fraction = f"greatest(bytes / {config.shard_bytes}, 1 / {config.shard_docs})"
    salt = f"pmod(xxhash64(doc_id), greatest(1, ceil(8 * crowd * {shard_fraction})))"
    features_col = extract_features(make_valid_utf8("text")).alias("own")
    features_df = docs.select(
        "doc_id", octet_length("text").alias("bytes"), features_col
    )
    # Assign shards to tasks round-robin. Hash partitioning so few keys would cause skew.
    num_tasks = min(
        num_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        features_df.select("doc_id", "bytes", "own.*")
        .withColumn("shard", expr(f"pmod(xxhash64(topic, {salt}), {num_shards})"))
        .withColumn("task", expr(f"int(shard % {num_tasks})"))
        .drop("bytes", "crowd")
        .repartitionById(num_tasks, "task")
        .groupBy("shard", "task")
        .applyInArrow(pack_group, _PIECE_SCHEMA)
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so readers can verify each piece's token ids."""
    return pieces.selectExpr(
        *("doc_id", "start", "length", "crc32(token_ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "occurrence", "token_ids"),
    )


def assemble_windows(pieces: DataFrame, window_size: int = 2048) -> DataFrame:
    """Return one row per window: ``sequence_id``, ordered ``doc_ids``, ``length``, ``token_ids``.

    Token ids are zero-padded to ``window_size``, unless ``length`` is a power of two.
    """
    windows_df = pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, doc_id))).doc_id AS doc_ids"),
        expr("sum(length) AS length"),
        expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset) AS token_ids"),
    )
    padded = f"rpad(token_ids, int(4 * if(bit_count(length) = 1, length, {window_size:d})), X'00')"
    return windows_df.withColumn("token_ids", expr(padded))
