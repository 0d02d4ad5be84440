"""Naive Bayes classifier that predicts a factor's sector from the words in its name.

The models are count tables joined to the tokenized names, so they scale to any vocabulary size.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, when

from carbonloom.analytics.folds import FOLD_EXPR, TRAINING_FOLDS_EXPR
from carbonloom.operators.keys import aggregate, join_nullsafe
from carbonloom.runtime import materialize

log = logging.getLogger(__name__)

_WORDS_EXPR = (
    r"explode(array_distinct(regexp_extract_all(lower(name), r'\p{L}{2,}', 0))) AS word"
)

# Probability assigned to a word that does not occur in a sector's training data.
_SMOOTHING = 0.001


def _train(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the factor counts per model and sector, and each word's per-sector weights.

    Weights are fixed-point integers (scaled by 1e6) so that sums do not depend on row order.
    """
    sector_counts = aggregate(
        examples.selectExpr("*", TRAINING_FOLDS_EXPR),
        ["model", "sector"],
        "sum(factors) AS sector_size",
    )
    fold_counts = aggregate(
        examples.selectExpr("*", _WORDS_EXPR),
        ["fold", "sector", "word"],
        "sum(factors) AS uses",
    )
    word_counts = aggregate(
        fold_counts.selectExpr("*", TRAINING_FOLDS_EXPR),
        ["model", "sector", "word"],
        "sum(uses) AS uses",
    )
    weight_expr = f"bigint(1e6 * log1p(uses / sector_size / {_SMOOTHING})) AS evidence"
    # The collected list is bounded: at most one entry per sector in the lookup.
    return sector_counts, aggregate(
        join_nullsafe(word_counts, sector_counts, ["model", "sector"]),
        ["model", "word"],
        f"collect_list(struct(sector, sector_size, {weight_expr})) AS votes",
    )


def suggest_sectors(factors: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return an out-of-fold ``predicted_sector`` for every factor, chosen from ``sectors``.

    Factors whose sector is in ``sectors`` are marked ``labelled`` and used for training. Names
    with only out-of-vocabulary words fall back to the most common sector.
    """
    examples = materialize(
        factors.join(sectors, "sector", "left").selectExpr(
            "factor_id",
            "sector",
            "scan_order IS NOT NULL AS labelled",
            "name",
            FOLD_EXPR,
        )
    )
    name_counts = aggregate(
        examples, ["name", "fold", "labelled", "sector"], "count(*) AS factors"
    )
    sector_counts, word_weights = _train(name_counts.filter("labelled"))

    tokens = (
        examples.selectExpr("name", "fold AS model")
        .distinct()
        .selectExpr("*", _WORDS_EXPR)
    )
    scores = aggregate(
        tokens.join(word_weights, ["model", "word"], "left").selectExpr(
            "*", "inline_outer(votes)"
        ),
        ["name", "model", "sector"],
        "sum(evidence) + bigint(1e6 * ln(max(sector_size))) AS score",
    )
    top_sectors = aggregate(
        scores, ["name", "model"], "max_by(sector, struct(score, sector)) AS best"
    )
    majority_sectors = aggregate(
        sector_counts,
        ["model"],
        "max_by(sector, struct(sector_size, sector)) AS common",
    )

    # A fold's model has no training data if all labelled factors are in that fold.
    has_labels = examples.filter("labelled").exists()
    fallback_sector = when(has_labels, sectors.selectExpr("min(sector)").scalar())
    return (
        join_nullsafe(
            examples.withColumnRenamed("fold", "model"),
            top_sectors,
            ["name", "model"],
            "left",
        )
        # Safe to broadcast: one row per fold.
        .join(broadcast(majority_sectors), "model", "left")
        .withColumn("predicted_sector", coalesce("best", "common", fallback_sector))
        .select("factor_id", "sector", "labelled", "predicted_sector")
    )


def compute_held_out_accuracy(suggestions: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and of a majority-class baseline on labelled factors."""
    by_sector = aggregate(
        suggestions.filter("labelled"),
        ["sector"],
        "count(*) AS factors",
        "count_if(predicted_sector = sector) AS hits",
    )
    return by_sector.selectExpr(
        "zeroifnull(sum(factors)) AS labelled_factors",
        "sum(hits) / sum(factors) AS accuracy",
        "max(factors) / sum(factors) AS baseline_accuracy",
    )


def suggest_and_report(factors: DataFrame, sectors: DataFrame) -> DataFrame:
    """Run ``suggest_sectors`` and log the held-out accuracy."""
    suggestions = materialize(suggest_sectors(factors, sectors))
    log.info(
        "sector model on held-out factors: %s",
        compute_held_out_accuracy(suggestions).first(),
    )
    return suggestions
