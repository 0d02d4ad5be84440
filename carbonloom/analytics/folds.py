"""K-fold cross-fitting: each factor is predicted by a model trained on all other folds."""

NUM_FOLDS = 5

FOLD_EXPR = f"int(pmod(xxhash64(factor_id), {NUM_FOLDS})) AS fold"

# Explode each training row into one row per model, excluding the model for its own fold.
TRAINING_FOLDS_EXPR = (
    f"explode(array_remove(sequence(0, {NUM_FOLDS - 1}), fold)) AS model"
)
