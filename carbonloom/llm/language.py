"""Bayesian language identification from a document's text, declared language and host.

By Bayes' rule, the posterior probability of a language is proportional to the product of

- the likelihood of the text, under byte trigram models trained on labelled documents;
- the probability of the declared language given that language, estimated from the corpus;
- a hierarchical host prior. The corpus language distribution is the prior for each top-level
  domain, which is the prior for its domains, and so on down to the host. A level with few documents
  is smoothed towards its parent, while one with many is dominated by its own counts.

The likelihood dominates for long texts; short texts rely more on the declaration and host prior.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    Column,
    array_max,
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    get,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from carbonloom.llm.expressions import double_array_literal, let
from carbonloom.llm.rows import hash_sample_predicate, unwrap, wrap
from carbonloom.llm.tasks import (
    Batches,
    sum_over_partitions,
    chunk_texts,
    limit_arrow_batch_size,
)
from carbonloom.llm.words import text_bytes
from carbonloom.operators.keys import aggregate, first_per_key, join_nullsafe
from carbonloom.runtime import materialize

# Language code for text that fits no trained language better than the uniform baseline.
UNDETERMINED = "und"

_HASH_BITS = 16
_NUM_BUCKETS = 2**_HASH_BITS
_LETTER_TABLE = bytes(
    b if b > 127 or chr(b) in string.ascii_lowercase else 32 for b in range(256)
)

_LOT_ROWS = 10

# Uniform smoothing weight for each language's trigrams, to allow for names, loan words and noise.
_NOISE = 0.1

# Prior strength, as a pseudo-count of documents.
_PRIOR_TEXTS = 5.0

# Probabilities are summed as fixed-point integers so that sums don't depend on row order.
_FIXED_POINT_SCALE = 10**6
_NUM_SALTS = 256


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios against a uniform baseline, per language and trigram bucket."""

    languages: Sequence[str]
    log_ratios: np.ndarray


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of the trigram around each byte (0 for non-letters) and text offsets."""
    data, offsets = text_bytes(pc.utf8_lower(texts), _LETTER_TABLE)
    windows = np.ndarray(offsets[-1], "<u4", data, strides=(1,))
    buckets = ((windows & 0xFFFFFF) * np.uint32(0x9E3779B1) >> (32 - _HASH_BITS)) + 1
    return (buckets * (data[1 : offsets[-1] + 1] != 32)).astype(np.intp), offsets


def fit_text_model(
    docs: DataFrame, rows_per_language: int = 1000, max_languages: int = 256
) -> TextModel:
    """Fit trigram models on at most ``rows_per_language`` distinct texts per ``lang``.

    Rows without a label or text are skipped. Only the ``max_languages`` most frequent are modelled.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.filter(f"lang NOT IN ('', '{UNDETERMINED}')").selectExpr(
        "lang", "text"
    )
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages)
    )
    languages = [row.lang for row in lang_counts]
    fractions = double_array_literal(
        2 * rows_per_language / row["count"] for row in lang_counts
    )
    lang_index = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    candidates = labelled.select(lang_index.cast("int").alias("number"), "text").filter(
        f"text <> '' AND {hash_sample_predicate('text', f'get({fractions}, number)')}"
    )
    # Shard each language's quota so that its texts do not all land in one task.
    num_shards = max(1, rows_per_language // _LOT_ROWS)
    sharded = candidates.distinct().selectExpr(
        "*", f"pmod(hash(text), {num_shards}) AS lot"
    )
    quota = rows_per_language // num_shards
    sample = first_per_key(sharded, ["number", "lot"], [xxhash64("text")], quota)

    def count_trigrams(batches: Batches, counts: np.ndarray) -> None:
        for batch in batches:
            for language in pc.unique(batch["number"]):
                bucket_counts = counts.reshape(-1, _NUM_BUCKETS + 1)[language.as_py()]
                texts = batch["text"].filter(pc.equal(batch["number"], language))
                for chunk in chunk_texts(texts):
                    bucket_counts += np.bincount(
                        _hash_trigrams(chunk)[0], minlength=len(bucket_counts)
                    )

    valid = sample.selectExpr("number", "make_valid_utf8(text) AS text")
    counts = sum_over_partitions(
        valid, count_trigrams, len(languages) * (_NUM_BUCKETS + 1)
    ).reshape(-1, _NUM_BUCKETS + 1)
    fractions = counts[:, 1:] / counts[:, 1:].sum(axis=1, keepdims=True).clip(1)
    log_ratios = np.pad(
        np.log((1 - _NOISE) * fractions * _NUM_BUCKETS + _NOISE), ((0, 1), (1, 0))
    )
    return TextModel([*languages, UNDETERMINED], log_ratios.astype(np.float32))


def with_language_likelihoods(docs: DataFrame, model: TextModel) -> DataFrame:
    """Add ``likelihoods``: the whole text's log-likelihood per language, null without letters."""
    limit_arrow_batch_size(docs.sparkSession)
    log_ratios = docs.sparkSession.sparkContext.broadcast(model.log_ratios)

    def score_chunk(chunk: pa.Array) -> pa.Array:
        buckets, offsets = _hash_trigrams(chunk)
        sums = [
            np.add.reduceat(ratios.take(buckets), offsets[:-1])
            for ratios in log_ratios.value
        ]
        # Each byte appears in three trigrams, so divide by 3 to avoid overcounting.
        return pa.ListArray.from_arrays(
            np.arange(len(chunk) + 1) * len(sums),
            np.stack(sums, axis=1).ravel() / 3,
            mask=pa.array(np.maximum.reduceat(buckets, offsets[:-1]) == 0),
        )

    @arrow_udf("array<float>")
    def compute_likelihoods(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(score_chunk, chunk_texts(texts))))

    scored = wrap(docs, likelihoods=compute_likelihoods(make_valid_utf8("text")))
    return unwrap(scored, likelihoods="likelihoods")


def _array_sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, term) -> total + term)"


def _softmax(logits: str) -> str:
    odds = let(
        "logs",
        logits,
        let("top", "array_max(logs)", "transform(logs, x -> exp(x - top))"),
    )
    return let(
        "odds",
        odds,
        let("whole", _array_sum("odds"), "transform(odds, x -> x / whole)"),
    )


def _elementwise_sum(column: str, length: int) -> str:
    return (
        f"array({', '.join(f'coalesce(sum({column}[{i}]), 0)' for i in range(length))})"
    )


def _aggregate_host_counts(host_counts: DataFrame, num_languages: int) -> DataFrame:
    """Sum language probabilities at each domain level, for every ``host`` and ``salt``."""
    host_counts = aggregate(
        host_counts,
        ["host", "salt"],
        f"{_elementwise_sum('mass', num_languages)} AS mass",
    )
    suffixes = ", ".join(f"substring_index(host, '.', {-depth})" for depth in (1, 2, 3))
    levels = host_counts.filter("host <> ''").selectExpr(
        "*", f"posexplode(array_distinct(array({suffixes}, host))) AS (depth, name)"
    )
    totals = aggregate(
        levels, ["name"], f"{_elementwise_sum('mass', num_languages)} AS counts"
    )
    return aggregate(
        join_nullsafe(levels.drop("mass"), totals, ["name"]),
        ["host", "salt"],
        "sort_array(collect_list(struct(depth, counts))).counts AS levels",
    )


def _fit_declaration_model(
    host_counts: DataFrame, num_languages: int
) -> tuple[np.ndarray, DataFrame]:
    """Estimate the corpus language prior and the likelihood of each ``claim`` per language.

    Claim 0 means undeclared and is uninformative. The prior assumes 90% of claims are correct.
    """
    counts = np.zeros((num_languages + 1, num_languages))
    for claim, mass in aggregate(
        host_counts, ["claim"], _elementwise_sum("mass", num_languages)
    ).collect():
        counts[claim] = np.array(mass) / _FIXED_POINT_SCALE
    corpus_prior = (counts.sum(axis=0) + 1) / (counts.sum() + num_languages)
    smoothed = counts[1:] + _PRIOR_TEXTS * (
        0.9 * np.eye(num_languages) + 0.1 / num_languages
    )
    likelihoods = [np.ones(num_languages), *(smoothed / smoothed.sum(axis=0))]
    table = pa.table({"claim": range(num_languages + 1), "chances": likelihoods})
    return corpus_prior, host_counts.sparkSession.createDataFrame(table)


def fuse_evidence(
    scored: DataFrame,
    languages: Sequence[str],
    declared: str = "declared",
    host: str = "host",
    min_confidence: float = 0.5,
) -> DataFrame:
    """Add ``language``, ``confidence``, ``text_language`` and ``kept`` to scored documents.

    ``scored`` is the output of ``with_language_likelihoods``. ``declared`` and ``host`` name
    columns in which null or empty means unknown. Host counts are leave-one-out, to avoid counting
    a row's own text twice. The input is scanned twice, is never materialized, and is shuffled only
    if the host table is too large to broadcast.
    """
    num_languages = len(languages)
    lang_codes = lit(list(languages))
    primary_subtag = regexp_extract(lower(declared), "^ *([a-z]*)", 1)
    declared_pos = greatest(
        array_position(lang_codes, col(declared)),
        array_position(lang_codes, primary_subtag),
    )
    rows = wrap(
        scored,
        own=f"transform({_softmax('likelihoods')}, p -> bigint(round(p * {_FIXED_POINT_SCALE})))",
        claim=when(declared_pos > 0, declared_pos)
        .when(primary_subtag != "", num_languages)
        .otherwise(0),
        host=lower(host),
    )
    # Salt on the integer and string columns to spread out the rows of skewed hosts.
    salt_fields = (
        field
        for field in scored.schema
        if isinstance(field.dataType, IntegralType | StringType)
    )
    row_hash = xxhash64("host", *(col("row")[field.name] for field in salt_fields))
    rows = rows.withColumn("salt", pmod(row_hash, _NUM_SALTS))
    mass_expr = f"{_elementwise_sum('own', num_languages)} AS mass"
    text_probs = rows.selectExpr("host", "salt", "claim", "explode(array(own)) AS own")
    host_counts = materialize(
        aggregate(text_probs, ["host", "salt", "claim"], mass_expr)
    )
    corpus_prior, claim_likelihoods = _fit_declaration_model(host_counts, num_languages)
    host_levels = materialize(
        _aggregate_host_counts(host_counts, num_languages).hint("rebalance")
    )
    leave_one_out = (
        f"zip_with(level, own, (mass, mine) -> (mass - mine) / {_FIXED_POINT_SCALE})"
    )
    smoothed = f"zip_with(others, above, (seen, was) -> (seen + {_PRIOR_TEXTS}D * was) / texts)"
    total_count = f"{_array_sum('others')} + {_PRIOR_TEXTS}D"
    smoothed = let("others", leave_one_out, let("texts", total_count, smoothed))
    prior = f"aggregate(coalesce(levels, array()), {double_array_literal(corpus_prior)}, (above, level) -> {smoothed})"
    metadata_scores = (
        f"zip_with({prior}, chances, (prior, chance) -> ln(prior * chance))"
    )
    posteriors = _softmax(
        f"zip_with({metadata_scores}, row.likelihoods, (rest, text) -> rest + text)"
    )
    fused = (
        join_nullsafe(rows, host_levels, ["host", "salt"], "left")
        .join(broadcast(claim_likelihoods), "claim")
        .selectExpr("row", f"explode(array({posteriors})) AS beliefs")
    )

    def get_top_language(scores: str) -> Column:
        return get(
            lang_codes, expr(f"int(array_position({scores}, array_max({scores}))) - 1")
        )

    confidence = coalesce(array_max("beliefs"), lit(0.0))
    is_known = (get_top_language("beliefs") != UNDETERMINED) | lit(num_languages == 1)
    return unwrap(
        fused,
        language=get_top_language("beliefs"),
        confidence=confidence,
        text_language=get_top_language("row.likelihoods"),
        kept=col("beliefs").isNotNull() & is_known & (confidence >= min_confidence),
    ).drop("likelihoods")


def identify_language(
    docs: DataFrame, model: TextModel, declared: str = "declared", host: str = "host"
) -> DataFrame:
    """Add ``language``, its ``confidence``, ``text_language`` (from the text alone) and ``kept``.

    Null texts and texts without letters have a null language. ``kept`` is false for those, for
    undetermined texts, and when confidence is below 0.5. If the model has no trained languages,
    all texts with letters are kept. Ties go to the language with more labelled rows. Duplicate
    rows are each counted and get the same result. Empty input gives empty output. Other columns
    pass through unless an output column has the same name.
    """
    return fuse_evidence(
        with_language_likelihoods(docs, model), model.languages, declared, host
    )
