"""Label models that estimate labeller accuracy without ground-truth labels.

Labellers vote 1 (yes), -1 (no) or 0 (abstain), and their errors are assumed to be independent.
Expectation-maximisation (EM) estimates their accuracies from overlapping votes (Dawid and Skene,
1979). It needs only the count of each vote pattern, which Spark aggregates over the whole corpus
into a table of at most ``3 ** labellers`` rows.
"""

from dataclasses import dataclass

import numpy as np

# Weight of each labeller's prior accuracy, as a pseudo-count of observed votes.
_PRIOR_VOTES = 10

# Keep accuracy above 0.5 to prevent label switching between the positive and negative classes.
_MIN_ACCURACY_MARGIN = 0.02


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


@dataclass(frozen=True)
class LabelModel:
    """A binary label model with a class prior and per-labeller sensitivity and specificity."""

    balance: float
    sensitivity: np.ndarray
    specificity: np.ndarray

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        yes_weights = np.log(self.sensitivity / (1 - self.specificity))
        no_weights = np.log((1 - self.sensitivity) / self.specificity)
        return (
            np.log(self.balance / (1 - self.balance))
            + (votes > 0) @ yes_weights
            + (votes < 0) @ no_weights
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of ``votes``."""
        return sigmoid(self.log_odds(votes))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    prior_accuracy: np.ndarray | float = 0.8,
    symmetric: bool = False,
    num_iterations: int = 200,
) -> LabelModel:
    """Fit a label model by EM to the patterns in ``votes``, weighted by ``counts``.

    A ``symmetric`` model has one accuracy per labeller and a uniform class prior, which suits data
    where one class may be absent. Accuracies are initialised to ``prior_accuracy`` and keep that
    value if there are no votes.
    """
    prior_accuracy = np.broadcast_to(prior_accuracy, votes.shape[1:])
    yes_counts = (votes > 0) * counts[:, None]
    no_counts = (votes < 0) * counts[:, None]

    def estimate_accuracy(correct: np.ndarray, incorrect: np.ndarray) -> np.ndarray:
        return (correct + _PRIOR_VOTES * prior_accuracy) / (
            correct + incorrect + _PRIOR_VOTES
        )

    model = LabelModel(0.5, prior_accuracy, prior_accuracy)
    for _ in range(num_iterations):
        p_true = model.posterior(votes)
        p_false = 1 - p_true
        if symmetric:
            accuracy = estimate_accuracy(
                p_true @ yes_counts + p_false @ no_counts,
                p_true @ no_counts + p_false @ yes_counts,
            )
            accuracy = np.maximum(accuracy, 0.5 + _MIN_ACCURACY_MARGIN)
            model = LabelModel(0.5, accuracy, accuracy)
        else:
            sensitivity = np.maximum(
                estimate_accuracy(p_true @ yes_counts, p_true @ no_counts),
                2 * _MIN_ACCURACY_MARGIN,
            )
            specificity = estimate_accuracy(p_false @ no_counts, p_false @ yes_counts)
            specificity = np.maximum(
                specificity, 1 - sensitivity + _MIN_ACCURACY_MARGIN
            )
            model = LabelModel(
                (p_true @ counts + 1) / (counts.sum() + 2), sensitivity, specificity
            )
    return model


@dataclass(frozen=True)
class DefectModel:
    """A latent class model for multiple defect types, each detected by only some labellers.

    With a single defect class, labeller errors would be strongly correlated, and the class would
    converge to one defect type. Instead, class 0 holds defect-free items, and each labeller has a
    class for the defects it flags. ``approval`` is each labeller's probability of voting yes in
    each class.
    """

    shares: np.ndarray
    approval: np.ndarray

    @property
    def sensitivity(self) -> np.ndarray:
        """Each labeller's accuracy on defect-free items."""
        return self.approval[0]

    @property
    def specificity(self) -> np.ndarray:
        """Each labeller's accuracy on defective items."""
        return np.average(1 - self.approval[1:], axis=0, weights=self.shares[1:])

    def memberships(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each class for each row of ``votes``."""
        log_likelihoods = (votes > 0) @ np.log(self.approval).T + (
            votes < 0
        ) @ np.log1p(-self.approval).T
        log_likelihoods[:, 1:][votes >= 0] = -np.inf
        joint = self.shares * np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        return joint / joint.sum(axis=1, keepdims=True)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the defect-free class for each row of ``votes``."""
        return self.memberships(votes)[:, 0]


def fit_defect_model(
    votes: np.ndarray, counts: np.ndarray, num_iterations: int = 100
) -> DefectModel:
    """Fit a defect model by EM to the patterns in ``votes``, weighted by ``counts``.

    Initialisation treats a single negative vote as noise and two or more as a defect.
    """
    negative_counts = (votes < 0).sum(axis=1, keepdims=True)
    memberships = np.hstack(
        [
            negative_counts < 2,
            (votes < 0) * (negative_counts > 1) / negative_counts.clip(1),
        ]
    )
    for _ in range(num_iterations):
        weights = memberships.T * counts
        yes_probs = (weights @ (votes > 0) + 0.5) / (weights @ (votes != 0) + 1)
        # Pseudo-counts on the defect-free class keep redundant defect classes from growing.
        class_counts = (
            weights.sum(axis=1) + np.r_[_PRIOR_VOTES, np.full(votes.shape[1], 0.01)]
        )
        model = DefectModel(class_counts / class_counts.sum(), yes_probs)
        memberships = model.memberships(votes)
    return model
