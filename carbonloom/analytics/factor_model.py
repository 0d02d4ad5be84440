"""Regression model that imputes implied factors for energy factors without estimates.

The log of a factor is modelled as the sum of unit, activity family, country and activity effects.
Each effect is fitted to the residuals of the previous ones and stored as a table with one row per
feature value, so the model scales to any number of activities.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carbonloom.analytics.folds import FOLD_EXPR, TRAINING_FOLDS_EXPR
from carbonloom.functions.measures import IMPLIED_FACTOR_EXPR
from carbonloom.operators.keys import aggregate, join_nullsafe
from carbonloom.plans.requests import IS_ENERGY
from carbonloom.plans.silver import country_code_sql
from carbonloom.runtime import materialize

log = logging.getLogger(__name__)

_FEATURES = ("unit", "family", "country", "activity_id")

# Store log values as fixed-point integers so that sums do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000

# After the unit effect is fitted, clip residuals to a factor of e ** 2 so that outliers caused by
# unit errors do not skew their group.
_LIMIT = 2 * _FIXED_POINT_SCALE

# Pseudo-count of zero-residual examples, which shrinks the effects of rare values toward zero.
_SHRINKAGE = 0.3


def _build_training_examples(factors: DataFrame, estimates: DataFrame) -> DataFrame:
    observed = estimates.filter(
        "co2e > 0 AND activity_value > 0 AND co2e_unit = 'kg'"
    ).selectExpr("factor_id", f"{IMPLIED_FACTOR_EXPR} AS observed")
    return (
        factors.filter(IS_ENERGY)
        .join(observed, "factor_id", "left")
        .selectExpr(
            "factor_id",
            "observed",
            "unit",
            "substring_index(activity_id, '-', 2) AS family",
            f"{country_code_sql('trim(region)')} AS country",
            "activity_id",
            FOLD_EXPR,
        )
    )


def _add_effect(df: DataFrame, effects: DataFrame, feature: str) -> DataFrame:
    joined = join_nullsafe(df, effects, ["model", feature], "left")
    return joined.withColumn("fitted", expr("fitted + coalesce(effect, 0)")).drop(
        "effect"
    )


def predict_factors(factors: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return the ``observed`` and out-of-fold ``predicted`` values for every energy factor."""
    examples = materialize(_build_training_examples(factors, estimates))
    labelled = examples.filter("observed IS NOT NULL")
    training = labelled.selectExpr("*", TRAINING_FOLDS_EXPR, "0L AS fitted")
    predictions = examples.selectExpr("*", "fold AS model", "0L AS fitted")

    residual = f"bigint({_FIXED_POINT_SCALE} * ln(observed)) - fitted"
    mean_expr = f"sum({residual}) / count(*)"
    robust_mean_expr = f"sum(greatest(least({residual}, {_LIMIT}), -{_LIMIT})) / (count(*) + {_SHRINKAGE}D)"
    for feature in _FEATURES:
        effect_expr = mean_expr if feature == "unit" else robust_mean_expr
        by_value = aggregate(
            training, ["model", feature], f"bigint({effect_expr}) AS effect"
        )
        effects = materialize(by_value)
        training = _add_effect(training, effects, feature)
        predictions = _add_effect(predictions, effects, feature)

    predicted_expr = (
        "double(NULL)" if labelled.isEmpty() else f"exp(fitted / {_FIXED_POINT_SCALE})"
    )
    return predictions.selectExpr(
        "factor_id", "unit", "observed", f"{predicted_expr} AS predicted"
    )


def compute_held_out_error(predictions: DataFrame) -> DataFrame:
    """Compute the median absolute log error of the model and of a per-unit median baseline."""
    labelled = predictions.filter("observed IS NOT NULL")
    unit_medians = aggregate(
        labelled, ["unit"], "percentile_approx(observed, 0.5) AS typical"
    )
    return join_nullsafe(labelled, unit_medians, ["unit"]).selectExpr(
        "count(*) AS observed_factors",
        "percentile_approx(abs(ln(predicted / observed)), 0.5) AS error",
        "percentile_approx(abs(ln(typical / observed)), 0.5) AS baseline_error",
    )


def predict_and_report(factors: DataFrame, estimates: DataFrame) -> DataFrame:
    """Run ``predict_factors`` and log the held-out error."""
    predictions = materialize(predict_factors(factors, estimates))
    log.info(
        "factor model on held-out factors: %s",
        compute_held_out_error(predictions).first(),
    )
    return predictions
