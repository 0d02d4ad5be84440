"""Detect and redact personal data (PII) using weak supervision (Ratner et al., "Snorkel", 2017).

Regexes generate candidate spans, and format, gazetteer and context labellers vote on each. Labeller
accuracy for each kind of PII is estimated from their agreement over the whole corpus. The resulting
soft labels train a logistic classifier that also uses span shape features.

Each text is processed within its row by SQL expressions, so texts are never shuffled. Training uses
only counts per combination of votes and features, of which there are a few thousand at most.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from carbonloom.llm.detectors import DETECTORS, NON_PII_KEYWORDS, Detector
from carbonloom.llm.expressions import (
    count_characters,
    double_array_literal,
    let,
    prefix_scan,
)
from carbonloom.llm.label_model import fit_label_model, sigmoid
from carbonloom.llm.rows import unwrap, wrap

# Prior accuracy of each labeller.
LABELLER_PRIORS = {"format": 0.9, "gazetteer": 0.8, "context": 0.85}

_FEATURE_EXPRS = (
    "value RLIKE '[0-9]'",
    r"value RLIKE r'\p{Ll}'",
    r"value RLIKE r'\p{Lu}'",
    "value RLIKE '[ ./-]'",
    "length(value) >= 20",
    r"before RLIKE r'[=:] ?[\x22\x27]?\z'",
)
_CONTEXT_CHARS = 40
_CANDIDATE_SCHEMA = (
    "struct<kind: int, start: int, end: int, certain: boolean, signs: array<int>>"
)

# Strength of the L2 regularization towards the prior accuracies, as a pseudo-count of spans.
_RIDGE_PENALTY = 2.0


def _distinct_kinds(detectors: Sequence[Detector]) -> list[str]:
    return list(dict.fromkeys(detector.kind for detector in detectors))


def _rlike_expr(column: str, pattern: str | None) -> str:
    return f"{column} RLIKE r'{pattern}'" if pattern else "false"


def _preceded_by_keyword(keywords: str | None, max_gap_words: int) -> str:
    gap = rf"(?:[^\p{{L}}\n]++\p{{L}}++){{0,{max_gap_words}}}[^\p{{L}}\n]*+\z"
    return _rlike_expr("before", keywords and rf"(?iu)(?<!\p{{L}}){keywords}{gap}")


def _vote_exprs(detector: Detector) -> list[str]:
    """Build SQL for each labeller's vote on ``value``, given the preceding text ``before``."""
    allowlisted = _rlike_expr("value", detector.harmless)
    in_gazetteer = _rlike_expr("value", detector.listed)
    non_pii_context = _preceded_by_keyword(NON_PII_KEYWORDS, 1)
    pii_context = _preceded_by_keyword(detector.cues, 2)
    return [
        f"CASE WHEN {detector.well_formed} THEN 1 WHEN {detector.malformed} THEN -1 ELSE 0 END",
        f"CASE WHEN {allowlisted} THEN -1 WHEN {in_gazetteer} THEN 1 ELSE 0 END",
        f"CASE WHEN {pii_context} THEN 1 WHEN {non_pii_context} THEN -1 ELSE 0 END",
    ]


def _detector_spans_expr(detector: Detector, kind_id: int) -> str:
    """Build SQL for one detector's candidate spans in ``text``; ``signs`` is votes, then features.

    Spark does not return match offsets, so they are computed as a running sum of the lengths of the
    matches and the gaps between them.
    """
    pattern = f"r'{detector.lead}{detector.pattern}'"
    matches = f"regexp_extract_all(text, {pattern}, 0)"
    values = "matches"
    if detector.lead:
        values = f"regexp_extract_all(text, r'{detector.lead}({detector.pattern})', 1)"
    offset_deltas = "transform(matches, (one, at) -> length(gaps[at]) + length(one))"
    prefix = "left(matches[at], length(matches[at]) - length(value))"
    span = f"""struct({kind_id}, ends[at] - length(value), ends[at], {detector.certain},
        array({", ".join([*_vote_exprs(detector), *(f"int({feature})" for feature in _FEATURE_EXPRS)])}))"""
    span = let("before", f"right(gaps[at] || {prefix}, {_CONTEXT_CHARS})", span)
    spans = f"cast(transform({values}, (value, at) -> {span}) AS array<{_CANDIDATE_SCHEMA}>)"
    if detector.certain:
        spans = f"filter({spans}, one -> one.signs[0] = 1)"
    spans = let("ends", prefix_scan(offset_deltas, "earlier + later"), spans)
    spans = f"if(size(matches) = 0, array(), {let('gaps', f'split(text, {pattern})', spans)})"
    return f"if({detector.hint}, {let('matches', matches, spans)}, array())"


def _candidate_spans_expr(detectors: Sequence[Detector]) -> str:
    """Build SQL for the candidate spans of all ``detectors`` in ``text``."""
    kinds = _distinct_kinds(detectors)
    candidates = ", ".join(
        _detector_spans_expr(d, kinds.index(d.kind)) for d in detectors
    )
    return let(
        "has_digit",
        f"{count_characters('text', '0123456789')} > 0",
        f"concat({candidates})",
    )


def _with_valid_text(docs: DataFrame) -> DataFrame:
    return wrap(docs, text="make_valid_utf8(coalesce(text, ''))")


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic PII classifier for spans, with a bias per kind and weights for votes and features."""

    detectors: Sequence[Detector]
    reliabilities: Mapping[str, Mapping[str, float]]
    biases: Sequence[float]
    weights: Sequence[float]

    def probability(self, span: str) -> str:
        terms = (
            f"{float(w)!r}D * {span}.signs[{i}]" for i, w in enumerate(self.weights)
        )
        return f"1 / (1 + exp(-({double_array_literal(self.biases)}[{span}.kind] + {' + '.join(terms)})))"


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on soft labels, with L2 regularization towards ``prior``.

    Updates use the fixed Hessian bound of Böhning and Lindsay (1988), so they never overshoot.
    """
    hessian_bound = 0.25 * features.T @ (
        features * counts[:, None]
    ) + _RIDGE_PENALTY * np.eye(len(prior))
    inverse_bound = np.linalg.inv(hessian_bound)
    weights = prior
    for _ in range(500):
        errors = counts * (labels - sigmoid(features @ weights))
        weights = weights + inverse_bound @ (
            errors @ features - _RIDGE_PENALTY * (weights - prior)
        )
    return weights


def fit_span_classifier(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> SpanClassifier:
    """Fit on all candidate spans in ``docs``, falling back to the priors if there are none."""
    kinds = _distinct_kinds(detectors)
    prior_accuracies = np.array(list(LABELLER_PRIORS.values()))
    spans_df = _with_valid_text(docs.select("text")).selectExpr(
        f"inline({_candidate_spans_expr(detectors)})"
    )
    pattern_counts = spans_df.groupBy("kind", "signs").count().collect()
    table = np.array(
        sorted([kind, count, *signals] for kind, signals, count in pattern_counts),
        dtype=int,
    )
    table = table.reshape(-1, 2 + len(LABELLER_PRIORS) + len(_FEATURE_EXPRS))
    table = table[table[:, 2 : 2 + len(LABELLER_PRIORS)].any(axis=1)]
    kind_ids = table[:, 0]
    counts = table[:, 1]
    signals = table[:, 2:]

    labels, reliabilities = np.zeros(len(table)), {}
    for kind_id, kind in enumerate(kinds):
        kind_mask = kind_ids == kind_id
        votes = signals[kind_mask, : len(LABELLER_PRIORS)]
        model = fit_label_model(
            votes, counts[kind_mask], prior_accuracies, symmetric=True
        )
        labels[kind_mask] = model.posterior(votes)
        reliabilities[kind] = dict(zip(LABELLER_PRIORS, model.sensitivity.tolist()))

    features = np.hstack([np.eye(len(kinds))[kind_ids], signals])
    prior = np.pad(
        np.log(prior_accuracies / (1 - prior_accuracies)),
        (len(kinds), len(_FEATURE_EXPRS)),
    )
    weights = _fit_logistic(features, labels, counts, prior).tolist()
    return SpanClassifier(
        detectors, reliabilities, weights[: len(kinds)], weights[len(kinds) :]
    )


def _accepted_spans_expr(classifier: SpanClassifier, threshold: float) -> str:
    """Build SQL for the accepted spans in text order, dropping uncertain spans nested in another.

    A span needs at least one positive vote, as training excludes spans where all labellers abstain.
    """
    with_positive_vote = f"filter(candidates, one -> array_contains(slice(one.signs, 1, {len(LABELLER_PRIORS)}), 1))"
    kind_names = ", ".join(
        f"'{kind}'" for kind in _distinct_kinds(classifier.detectors)
    )
    scored = f"""transform({with_positive_vote}, one -> struct(
        one.start, -one.end AS longest, NOT one.certain AS doubtful, one.end, one.kind,
        {classifier.probability("one")} AS probability))"""
    is_likely = f"one -> NOT one.doubtful OR one.probability >= {threshold}"
    ordered = f"sort_array(filter({scored}, {is_likely}))"
    is_certain_or_outermost = (
        "(one, at) -> NOT one.doubtful OR one.end > coalesce(get(reach, at - 1), 0)"
    )
    accepted = f"""transform(filter(ordered, {is_certain_or_outermost}), one -> struct(
        array({kind_names})[one.kind] AS kind, one.start, one.end, NOT one.doubtful AS certain,
        one.probability))"""
    running_max_end = prefix_scan("ordered.end", "greatest(earlier, later)")
    return let("ordered", ordered, let("reach", running_max_end, accepted))


def _with_spans(
    docs: DataFrame, classifier: SpanClassifier | None, threshold: float
) -> DataFrame:
    """Return wrapped rows with ``text`` and ``spans``, using a generator to prevent re-evaluation.

    Use only one generator: Spark loses fields of ``row`` when it prunes them under two generators.
    """
    classifier = classifier or fit_span_classifier(docs)
    spans = let(
        "candidates",
        _candidate_spans_expr(classifier.detectors),
        _accepted_spans_expr(classifier, threshold),
    )
    return _with_valid_text(docs).selectExpr("*", f"explode(array({spans})) AS spans")


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None, threshold: float = 0.6
) -> DataFrame:
    """Add ``spans``: ``kind``, ``start``, ``end``, ``certain`` and ``probability``, in text order.

    Offsets are zero-based code points, with ``end`` exclusive. Spans marked ``certain`` are always
    reported, even where kinds overlap; others must reach ``threshold``. If ``classifier`` is
    omitted, one is fitted on ``docs``. Null and empty texts have no spans. Each row, including
    duplicates, is scanned independently and in full. Empty input gives empty output. Other columns
    pass through, unless an output column has the same name.
    """
    return unwrap(_with_spans(docs, classifier, threshold), spans="spans")


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None, threshold: float = 0.6
) -> DataFrame:
    """Replace the spans that ``find_personal_data`` finds in ``text`` with tags like ``[EMAIL]``.

    Overlapping spans are merged into one tag. Texts without spans, including nulls, are unchanged.
    """

    def substring_expr(start: str, end: str) -> str:
        # UTF-32 allows constant-time indexing; each substr on a string would scan from the start.
        byte_slice = f"substr(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(X'0000FEFF' || {byte_slice}, 'UTF-32')"

    prev_end = "coalesce(get(reach, at - 1), 0)"
    tagged = f"{substring_expr(prev_end, 'one.start')} || '[' || upper(one.kind) || ']'"
    segments = (
        f"transform(spans, (one, at) -> if(one.start < {prev_end}, '', {tagged}))"
    )
    redacted = f"concat_ws('', {segments}, substr(text, element_at(reach, -1) + 1))"
    redacted = let(
        "reach", prefix_scan("spans.end", "greatest(earlier, later)"), redacted
    )
    redacted = let("wide", "encode(text, 'UTF-32')", redacted)
    spans_df = _with_spans(docs, classifier, threshold)
    return unwrap(spans_df, text=f"if(size(spans) = 0, row.text, {redacted})")
