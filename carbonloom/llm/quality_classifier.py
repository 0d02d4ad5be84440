"""Score document quality using weak supervision, with no manual labels.

Overlapping heuristics vote on every document. A label model estimates each one's accuracy from the
votes over the whole corpus and converts the votes to probabilities. These soft labels train a linear
model over hashed words and word shapes, which also scores texts on which the heuristics abstain.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from carbonloom.llm.label_model import DefectModel, fit_defect_model, sigmoid
from carbonloom.llm.rows import hash_sample_predicate, unwrap, wrap
from carbonloom.llm.tasks import (
    Batches,
    from_binary,
    sizes_to_offsets,
    sum_over_partitions,
    chunk_texts,
    limit_arrow_batch_size,
)
from carbonloom.llm.words import HASH_STRIDE, count_per_text, mix_bits, split_words
from carbonloom.operators.keys import aggregate, first_per_key
from carbonloom.runtime import materialize

# Each labeller checks one text metric, a fraction of the words unless the name says otherwise:
# (minimum word count, range within which it votes good, range outside which it votes bad).
LABELLERS = {
    "with_symbols": (1, (0, 0.05), (0, 0.2)),
    "in_capitals": (3, (0, 0.2), (0, 0.5)),
    "exclaimed": (3, (0, 0.05), (0, 0.25)),
    "without_letters": (3, (0, 0.1), (0, 0.35)),
    "plain": (8, (0.55, 1), (0.2, 1)),
    "ending_a_sentence": (100, (0.02, 0.25), (0.004, 0.5)),
    "same_as_last": (8, (0, 0.05), (0, 0.3)),
    "same_as_last_but_one": (8, (0, 0.05), (0, 0.25)),
    "commonest_word": (20, (0, 0.12), (0, 0.25)),
    "commonest_pair": (20, (0, 0.05), (0, 0.15)),
    "vocabulary_exponent": (20, (0.88, 1), (0.8, 1)),
}

_FEATURE_BITS = 18
_SHARD_ROWS = 4000
_ROUNDS = 2
_EPOCHS = 3
_LEARNING_RATE = 0.5

# A word's shape is a bitmask of its character classes. Non-ASCII characters count as letters.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".?",
    ",;:'\"()-",
    "!",
)
_LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _EXCLAIM, _SYMBOL, _FOREIGN = (
    2**bit for bit in range(8)
)


def _classify_byte(byte: int) -> int:
    if byte > 127:
        return _FOREIGN
    flags = [2**bit for bit, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars]
    return flags[0] if flags else _SYMBOL * (chr(byte) not in string.whitespace)


_CHAR_CLASS_TABLE = np.array(
    [_classify_byte(byte) for byte in range(256)], dtype=np.uint8
)


class _TextBatch:
    """A batch of texts represented as word hashes and word shapes."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts, table=None)
        self.sizes = words.per_text
        self.owners = words.owners()
        self.hashes = words.hashes()
        self.shapes = np.bitwise_or.reduceat(
            _CHAR_CLASS_TABLE.take(words.data), words.starts
        )
        self.last, self.last_but_one = self._earlier(self.hashes, 1), self._earlier(
            self.hashes, 2
        )

    def _earlier(self, values: np.ndarray, lag: int) -> np.ndarray:
        lagged = np.zeros_like(values)
        lagged[lag:] = values[:-lag] * (self.owners[lag:] == self.owners[:-lag])
        return lagged

    def _share(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.owners[mask], minlength=len(self.sizes)
        ) / self.sizes.clip(1)

    def _variety(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct hash count and the relative frequency of its top hash."""
        text_idx, _, counts = count_per_text(self.owners, hashes >> 32)
        max_counts = np.zeros(len(self.sizes), np.int64)
        np.maximum.at(max_counts, text_idx, counts)
        return np.bincount(
            text_idx, minlength=len(self.sizes)
        ), max_counts / self.sizes.clip(1)

    def votes(self) -> np.ndarray:
        vocab_sizes, top_word_ratio = self._variety(self.hashes)
        metrics = {
            "with_symbols": self._share(self.shapes & _SYMBOL > 0),
            "in_capitals": self._share(self.shapes & (_LOWER | _UPPER) == _UPPER),
            "exclaimed": self._share(self.shapes & _EXCLAIM > 0),
            "without_letters": self._share(
                self.shapes & (_LOWER | _UPPER | _FOREIGN) == 0
            ),
            "plain": self._share(self.shapes | _LOWER | _FOREIGN == _LOWER | _FOREIGN),
            "ending_a_sentence": self._share(self.shapes & _STOP > 0),
            "same_as_last": self._share(self.hashes == self.last),
            "same_as_last_but_one": self._share(self.hashes == self.last_but_one),
            "commonest_word": top_word_ratio,
            "commonest_pair": self._variety(self.last * HASH_STRIDE + self.hashes)[1],
            "vocabulary_exponent": np.log1p(vocab_sizes) / np.log1p(self.sizes.clip(1)),
        }
        votes = []
        for name, (min_words, good_range, allowed_range) in LABELLERS.items():
            metric = metrics[name]
            in_range = (
                (low <= metric) & (metric <= high)
                for low, high in (good_range, allowed_range)
            )
            votes.append((sum(in_range) - 1) * (self.sizes >= min_words))
        return np.stack(votes, axis=1).astype(np.int8)

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse word and shape features: text index, bucket, sqrt of relative frequency."""
        repeat_flags = (self.hashes == self.last) + 2 * (
            self.hashes == self.last_but_one
        )
        shape_hashes = mix_bits((repeat_flags * 256 + self.shapes + 1).view(np.uint64))
        buckets = np.stack([self.hashes, shape_hashes], axis=1).ravel() >> (
            64 - _FEATURE_BITS
        )
        text_idx, buckets, counts = count_per_text(np.repeat(self.owners, 2), buckets)
        return text_idx, buckets, np.sqrt(counts / self.sizes[text_idx])


def _map_text_batches(
    texts: pa.Array, func: Callable[[_TextBatch], np.ndarray]
) -> np.ndarray:
    return np.concatenate([func(_TextBatch(chunk)) for chunk in chunk_texts(texts)])


@dataclass(frozen=True)
class QualityModel:
    """The accuracies of ``LABELLERS``, and the scorer's weight for each hashed feature."""

    labels: DefectModel
    weights: np.ndarray


def _fit_label_model(texts_df: DataFrame) -> tuple[DefectModel, int]:
    """Return the label model and distinct text count. Duplicates count once to avoid biasing it."""

    @arrow_udf("binary")
    def compute_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, _map_text_batches(texts, _TextBatch.votes)), pa.binary()
        )

    votes_df = texts_df.select("digest", compute_votes("text").alias("votes"))
    pattern_counts = sorted(
        aggregate(votes_df, ["votes"], "count(DISTINCT digest)").collect()
    )
    votes = np.frombuffer(b"".join(votes for votes, _ in pattern_counts), np.int8)
    counts = np.array([count for _, count in pattern_counts])
    return fit_defect_model(votes.reshape(-1, len(LABELLERS)), counts), int(
        counts.sum()
    )


def _train_shard(
    texts: pa.Array, label_model: DefectModel, weights: np.ndarray
) -> np.ndarray:
    """Return ``weights`` updated on one shard of the sample, using AdaGrad on the logistic loss."""
    examples = []
    for batch in map(_TextBatch, chunk_texts(texts)):
        votes, (text_idx, buckets, values) = batch.votes(), batch.features()
        offsets = sizes_to_offsets(np.bincount(text_idx, minlength=len(votes)))[1:]
        rows = zip(
            np.split(buckets, offsets),
            np.split(values, offsets),
            label_model.posterior(votes),
        )
        examples += (row for row, has_vote in zip(rows, votes.any(axis=1)) if has_vote)
    weights, squared_grad_sums = weights.copy(), np.full(len(weights), 0.01)
    for buckets, values, label in examples * _EPOCHS:
        gradient = (sigmoid(weights[buckets] @ values) - label) * values
        squared_grad_sums[buckets] += gradient**2
        weights[buckets] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[buckets])
        )
    return weights


def _train_and_average(
    sample_df: DataFrame, label_model: DefectModel, weights: np.ndarray
) -> np.ndarray:
    """Train every shard from the same weights and average the results (McDonald et al., 2010)."""

    def train(shard: pa.Table) -> pa.Table:
        shard_weights = _train_shard(
            shard.sort_by("digest")["text"].combine_chunks(), label_model, weights
        )
        return pa.table(
            {"sums": [(np.append(shard_weights, 1) * len(shard)).tobytes()]}
        )

    def accumulate(batches: Batches, total: np.ndarray) -> None:
        for batch in batches:
            total += (
                from_binary(batch["sums"], float)[0].reshape(-1, len(total)).sum(axis=0)
            )

    # Materialize between the two steps so each task needs one Python worker instead of two.
    trained_df = materialize(
        sample_df.groupBy("shard").applyInArrow(train, "sums binary")
    )
    sums = sum_over_partitions(trained_df, accumulate, len(weights) + 1)
    return sums[:-1] / max(sums[-1], 1)


def fit_quality_model(docs: DataFrame, sample_rows: int = 24_000) -> QualityModel:
    """Fit the label model on all of ``docs``, and the scorer on at most ``sample_rows`` of them."""
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.selectExpr("text", "xxhash64(text) AS digest")
    label_model, num_distinct = _fit_label_model(texts_df)
    num_shards = max(1, math.ceil(min(sample_rows, num_distinct) / _SHARD_ROWS))
    sample_df = texts_df.filter(
        hash_sample_predicate("digest", sample_rows / max(num_distinct, 1))
    )
    sharded_df = first_per_key(sample_df, ["digest"], ["digest"]).selectExpr(
        "*", f"pmod(digest, {num_shards}) AS shard"
    )
    train_df = materialize(
        first_per_key(sharded_df, ["shard"], ["digest"], sample_rows // num_shards)
    )
    weights = np.zeros(2**_FEATURE_BITS)
    for _ in range(_ROUNDS):
        weights = _train_and_average(train_df, label_model, weights)
    return QualityModel(label_model, weights)


def score_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``kept``, which is true if it reaches ``threshold``.

    If ``model`` is omitted, one is fitted on ``docs``. Null texts and texts without words score 0.
    Texts are not truncated, and identical texts get the same score. Empty input gives empty output.
    Other columns pass through, unless an output column has the same name.
    """
    limit_arrow_batch_size(docs.sparkSession)
    weights_bc = docs.sparkSession.sparkContext.broadcast(
        (model or fit_quality_model(docs)).weights
    )

    def score_batch(batch: _TextBatch) -> np.ndarray:
        text_idx, buckets, values = batch.features()
        log_odds = np.bincount(
            text_idx, weights_bc.value[buckets] * values, len(batch.sizes)
        )
        return sigmoid(log_odds).round(6) * (batch.sizes > 0)

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(_map_text_batches(texts, score_batch))

    scored_df = wrap(docs, score=score_texts.asNondeterministic()("text"))
    return unwrap(scored_df, quality_score="score", kept=col("score") >= threshold)
