"""Text scoring with a hidden Markov language model trained on the corpus itself.

Each frequent word has its own emission symbol. Rare words share one symbol and are distinguished
by their corpus counts. This gives every word its own probability while bounding the size of the
broadcast model. Only rare words, which cannot be hot keys, are shuffled to join with their counts.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from carbonloom.llm.markov import Markov, add_expected_counts, log10_likelihoods
from carbonloom.llm.rows import unwrap, wrap
from carbonloom.llm.tasks import (
    Batches,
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
from carbonloom.llm.words import split_words
from carbonloom.operators.keys import aggregate, join_nullsafe
from carbonloom.runtime import materialize

# Additive smoothing for every word count, and for one extra entry covering all unseen words.
SMOOTHING = 0.1

_END, _RARE, _FIRST_WORD = range(3)

# Training splits texts into independent segments of this many tokens. Scoring uses whole texts.
_SEGMENT_LENGTH = 512
_TOKENS_PER_BATCH = 2**19


@dataclass(frozen=True)
class Vocabulary:
    """Training word counts: a DataFrame for ``rare`` words and arrays for frequent words."""

    rare: DataFrame
    frequent: np.ndarray
    symbol_counts: np.ndarray
    distinct: int

    @property
    def tokens(self) -> int:
        return int(self.symbol_counts.sum())

    def masses(self) -> np.ndarray:
        """Return the smoothed count of each symbol. The rare symbol also covers unseen words."""
        masses = self.symbol_counts + SMOOTHING
        masses[_RARE] += SMOOTHING * max(self.distinct - len(self.frequent) - 1, 0)
        return masses


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    chain: Markov


def _build_vocabulary(texts: DataFrame, max_symbols: int) -> Vocabulary:
    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            hashes = [
                split_words(chunk).hashes() for chunk in chunk_texts(batch["text"])
            ]
            words, counts = count_sorted(np.sort(np.concatenate(hashes).view(np.int64)))
            yield pa.record_batch({"word": words, "uses": counts})

    limit_arrow_batch_size(texts.sparkSession)
    partial_counts = texts.mapInArrow(count_words, "word bigint, uses bigint")
    counts = materialize(aggregate(partial_counts, ["word"], "sum(uses) AS uses"))
    # Safe to collect: one row per distinct count, so fewer than sqrt(2 * tokens) rows.
    histogram = (
        counts.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
    )
    freqs, words_per_freq = (column.to_numpy() for column in histogram.columns)
    max_rare_freq = int(
        freqs[words_per_freq.cumsum() > max_symbols - _FIRST_WORD].max(initial=0)
    )

    frequent = counts.where(f"uses > {max_rare_freq}").toArrow().sort_by("word")
    end_count = texts.count()
    rare_count = (freqs * words_per_freq)[freqs <= max_rare_freq].sum()
    return Vocabulary(
        rare=counts.where(f"uses <= {max_rare_freq}"),
        frequent=frequent["word"].to_numpy(),
        symbol_counts=np.r_[end_count, rare_count, frequent["uses"].to_numpy()],
        distinct=int(words_per_freq.sum()) + (end_count > 0),
    )


def _encode_texts(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with its ``symbols`` (including the end token) and ``rare`` word hashes."""
    frequent = df.sparkSession.sparkContext.broadcast(pd.Index(vocabulary.frequent))

    def encode_chunk(chunk: pa.Array) -> pa.Array:
        words = split_words(chunk)
        hashes = words.hashes().view(np.int64)
        offsets = sizes_to_offsets(words.per_text)
        symbols = (frequent.value.get_indexer(hashes) + _FIRST_WORD).astype(np.uint16)
        rare_indices = np.flatnonzero(symbols == _RARE)
        columns = [
            to_binary(np.insert(symbols, offsets[1:], _END), words.per_text + 1),
            pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, offsets), hashes[rare_indices]
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["symbols", "rare"])

    @arrow_udf("symbols binary, rare array<bigint>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(encode_chunk, chunk_texts(texts))))

    other_columns = [name for name in df.columns if name != "text"]
    return df.withColumn("text", encode("text")).select(*other_columns, "text.*")


def _init_hmm(masses: np.ndarray, num_states: int, seed: int) -> Markov:
    """Initialize an HMM with strong self-transitions and randomly perturbed unigram emissions."""
    emissions = masses * np.random.default_rng(seed).exponential(
        size=(num_states, len(masses))
    )
    return Markov(
        np.full(num_states, 1 / num_states),
        0.9 * np.eye(num_states) + 0.1 / num_states,
        emissions / emissions.sum(axis=1, keepdims=True),
    )


def _baum_welch_step(hmm: Markov, sequences: DataFrame, masses: np.ndarray) -> Markov:
    """Run one Baum-Welch iteration: sum expected counts across partitions, then normalize."""
    num_states = len(hmm.initial)
    broadcast_hmm = sequences.sparkSession.sparkContext.broadcast(
        [t.astype(np.float32) for t in hmm]
    )

    def accumulate_counts(batches: Batches, totals: np.ndarray) -> None:
        model = Markov(*broadcast_hmm.value)
        counts = Markov.view(totals, num_states)
        for batch in batches:
            symbols, sizes = from_binary(batch["symbols"], np.uint16)
            num_segments = -(-sizes // _SEGMENT_LENGTH)
            remaining = np.repeat(
                sizes, num_segments
            ) - _SEGMENT_LENGTH * concat_ranges(
                np.zeros_like(num_segments), num_segments
            )
            segment_sizes = np.minimum(remaining, _SEGMENT_LENGTH)
            offsets = sizes_to_offsets(segment_sizes)
            for chunk in chunk_by_size(segment_sizes, _TOKENS_PER_BATCH):
                add_expected_counts(
                    model, symbols[offsets[chunk.start] :], segment_sizes[chunk], counts
                )

    num_params = sum(table.size for table in hmm)
    counts = Markov.view(
        sum_over_partitions(sequences.select("symbols"), accumulate_counts, num_params),
        num_states,
    )
    # Smooth emissions towards the unigram distribution, averaging one pseudo-count per symbol.
    priors = (SMOOTHING, SMOOTHING, masses / masses.mean())
    smoothed = (table + prior for table, prior in zip(counts, priors))
    return Markov(*(table / table.sum(axis=-1, keepdims=True) for table in smoothed))


@dataclass(frozen=True)
class TrainingConfig:
    """HMM hyperparameters: the number of hidden states, training passes and emission symbols."""

    states: int = 8
    passes: int = 5
    symbols: int = 2**16
    seed: int = 0

    def __post_init__(self) -> None:
        if self.states < 1 or not _FIRST_WORD <= self.symbols <= 2**16:
            raise ValueError("a model needs a state, and 2 to 65536 symbols")

    def run(self, vocabulary: Vocabulary, sequences: DataFrame) -> LanguageModel:
        hmm = _init_hmm(vocabulary.masses(), self.states, self.seed)
        for _ in range(self.passes):
            hmm = _baum_welch_step(hmm, sequences, vocabulary.masses())
        return LanguageModel(vocabulary, hmm)


def _score_encoded(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the materialized output of ``_encode_texts``. Rows must have a unique ``row_id``."""
    vocabulary = model.vocabulary
    masses = model.vocabulary.masses()
    is_not_rare = np.arange(len(masses)) != _RARE
    is_seen = vocabulary.symbol_counts > 0
    tables = [np.log10(masses) * is_not_rare, is_seen & is_not_rare, *model.chain]
    broadcast_tables = encoded.sparkSession.sparkContext.broadcast(tables)

    @arrow_udf("tokens bigint, known bigint, log_masses double, chain double")
    def score_sequences(column: pa.Array) -> pa.Array:
        log_masses, is_known, *hmm_params = broadcast_tables.value
        symbols, sizes = from_binary(column, np.uint16)
        texts = np.split(symbols, sizes_to_offsets(sizes)[1:-1])
        results = [
            sizes,
            [np.count_nonzero(is_known.take(text)) for text in texts],
            [log_masses.take(text).sum() for text in texts],
            log10_likelihoods(Markov(*hmm_params), symbols, sizes),
        ]
        return pa.StructArray.from_arrays(
            results, ["tokens", "known", "log_masses", "chain"]
        )

    rare_words = encoded.selectExpr("row_id", "explode(rare) AS word")
    rare_stats = aggregate(
        join_nullsafe(rare_words, vocabulary.rare, ["word"], "left"),
        ["row_id"],
        "count(*) AS rare_tokens",
        "count(uses) AS rare_known",
        f"sum(log10(coalesce(uses, 0) + {SMOOTHING}D)) AS rare_log_masses",
    )
    scored = encoded.withColumn("symbols", score_sequences("symbols")).drop("rare")
    joined = scored.join(rare_stats, "row_id", "left").fillna(0, rare_stats.columns[1:])
    total_mass = vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1)
    return unwrap(
        joined,
        n_tokens="symbols.tokens",
        n_known="symbols.known + rare_known",
        train_tokens=f"{vocabulary.tokens}L",
        base_score=f"symbols.log_masses + rare_log_masses - symbols.tokens * log10({total_mass}D)",
        score=f"symbols.chain + rare_log_masses - rare_tokens * log10({masses[_RARE]}D)",
    )


def _stored(docs: DataFrame, vocabulary: Vocabulary, **extra_columns: str) -> DataFrame:
    rows = wrap(
        docs, text="text", row_id="monotonically_increasing_id()", **extra_columns
    )
    rows = rows.withColumn("row", col("row").dropFields("text"))
    return materialize(_encode_texts(rows, vocabulary))


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on every word of ``docs``. The model is valid only while the scratch space exists."""
    texts = docs.select("text")
    vocabulary = _build_vocabulary(texts, config.symbols)
    return config.run(
        vocabulary, materialize(_encode_texts(texts, vocabulary).select("symbols"))
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text``, which must not be the only column, with the ``score_corpus`` metrics."""
    return _score_encoded(_stored(docs, model.vocabulary), model)


def score_corpus(
    docs: DataFrame, train_filter: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows matching the SQL predicate ``train_filter``, and score all rows.

    ``text`` is replaced by ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (smoothed unigram log10 probability) and ``score`` (HMM log10 probability).
    Tokens are the words, with A-Z lowercased, plus an end token; a null or empty text has only the
    end token. Texts of any length are scored exactly. Duplicate rows are each counted and get the
    same score. With no training rows, all tokens are unknown. Empty input gives empty output.
    Other columns pass through unless an output column has the same name.
    """
    vocabulary = _build_vocabulary(
        docs.where(train_filter).select("text"), config.symbols
    )
    encoded = _stored(docs, vocabulary, is_training=train_filter)
    return _score_encoded(encoded, config.run(vocabulary, encoded.where("is_training")))
