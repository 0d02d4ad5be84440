"""Heuristic quality rules, run as a cascade that stops at the first one a document breaks.

The cheapest cascade puts first the rule that rejects most per unit of cost, among the documents
that the earlier rules let through (Babu et al., "Adaptive Ordering of Pipelined Stream Filters",
2004). Both figures are measured on a sample. The order changes the work, never who is kept.

A count is computed only when the cascade reaches a rule that reads it, unless the caller wants it
of every document.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from carbonloom.llm.expressions import WORD_PATTERN, count_characters, let, split_words
from carbonloom.llm.rows import unwrap, wrap
from carbonloom.operators.keys import aggregate

log = logging.getLogger(__name__)


def _repeated_word_count_expr() -> str:
    """How many of ``word_list`` lie in a three-word window that occurs more than once.

    Sorting brings equal windows together, so a long text costs ``n log n`` and no shuffle.
    """
    code = "xxhash64(word_list[at], word_list[at + 1], word_list[at + 2])"
    windows = f"""sort_array(transform(
        sequence(0, size(word_list) - 3), at -> struct({code} AS code, at AS place)))"""
    has_twin = (
        "one.code = get(windows, at - 1).code OR one.code = get(windows, at + 1).code"
    )
    starts = let("windows", windows, f"filter(windows, (one, at) -> {has_twin}).place")
    covered = (
        f"array_distinct(flatten(transform({starts}, at -> array(at, at + 1, at + 2))))"
    )
    return f"if(size(word_list) < 4, 0, size({covered}))"


_LINES_EXPR = f"filter(split(text, chr(10)), line -> line RLIKE r'{WORD_PATTERN[:-1]}')"

COUNT_EXPRS = {
    "n_words": "bigint(size(word_list))",
    "word_chars": "bigint(length(concat_ws('', word_list)))",
    "n_symbols": count_characters("text", "#*$%&|<>"),
    "n_dup_lines": let(
        "lines", _LINES_EXPR, "bigint(size(lines) - size(array_distinct(lines)))"
    ),
    "n_repeat_words": f"bigint({_repeated_word_count_expr()})",
}

# Each rule is SQL over ``text`` and ``COUNTS`` that is true of the documents it rejects.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
DEFAULT_RULES = BASE_RULES | {
    "symbol_heavy": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "repeated_lines": f"2 * n_dup_lines > 1 + {count_characters('text', '\n')}",
    "exclaiming": f"4 * {count_characters('text', '!')} > n_words",
    "shouting": r"2 * regexp_count(text, r'\p{Lu}{2,}') > n_words",
    "mostly_digits": f"2 * {count_characters('text', '0123456789')} > word_chars",
    "trailing_off": "10 * (octet_length(text) - octet_length(replace(text, '...'))) > 3 * n_words",
    "filler_text": "contains(text, 'orem ipsum')",
}

_NANO_TIME_EXPR = "bigint(java_method('java.lang.System', 'nanoTime'))"


def _with_counts(docs: DataFrame, shown: Sequence[str]) -> DataFrame:
    """Wrapped rows with ``text``, its ``word_list`` and the ``shown`` counts.

    They are computed under a generator, so that no rule and no filter gets a copy of its own.
    """
    counts = ", ".join(
        [
            "word_list AS word_list",
            *(f"{COUNT_EXPRS[name]} AS {name}" for name in shown),
        ]
    )
    return wrap(docs, text="coalesce(text, '')").selectExpr(
        "*",
        f"inline(transform(array({split_words('text')}), word_list -> struct({counts})))",
    )


def _inline_missing_counts(rule: str, shown: Sequence[str]) -> str:
    """``rule``, made to compute for itself the counts that it reads and that are not ``shown``."""
    for name, count in COUNT_EXPRS.items():
        if name not in shown and re.search(rf"\b{name}\b", rule):
            rule = let(name, count, rule)
    return rule


@dataclass(frozen=True)
class RuleProfile:
    """What a sample showed: nanoseconds per document, and how many broke each set of rules."""

    costs: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def rejected(self, rule: str, after: Sequence[str] = ()) -> int:
        """How many documents ``rule`` rejects that pass the rules in ``after``."""
        return sum(
            count
            for broken, count in self.outcomes.items()
            if rule in broken and broken.isdisjoint(after)
        )

    def best_order(self) -> list[str]:
        """Most new rejections per cost first. Rules that add none follow, cheapest first."""
        order = []
        waiting = sorted(self.costs, key=self.costs.get)
        while waiting:
            order.append(
                max(waiting, key=lambda r: self.rejected(r, order) / self.costs[r])
            )
            waiting.remove(order[-1])
        return order


def profile_rules(
    docs: DataFrame,
    rules: Mapping[str, str] = DEFAULT_RULES,
    counts: Sequence[str] = (),
    sample_rows: int = 2000,
) -> RuleProfile:
    """Run every rule on about ``sample_rows`` documents, reading the JVM's clock between rules.

    A cost is the median over the sample, which pauses for garbage collection don't disturb. The
    ``counts`` that every document gets anyway cost a rule nothing.
    """
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    tests = (_inline_missing_counts(rule, counts) for rule in rules.values())
    steps = (
        f"struct(({test}) IS TRUE AS broken, {_NANO_TIME_EXPR} AS clock)"
        for test in tests
    )
    trials = _with_counts(sample, counts).selectExpr(
        f"array(struct(false AS broken, {_NANO_TIME_EXPR} AS clock), {', '.join(steps)}) AS steps"
    )
    times = (f"steps[{at + 1}].clock - steps[{at}].clock" for at in range(len(rules)))
    medians = ", ".join(f"percentile_approx({time}, 0.5)" for time in times)
    patterns = aggregate(
        trials.selectExpr("steps.broken", "steps"),
        ["broken"],
        "count(*) AS documents",
        f"array({medians}) AS medians",
    ).collect()
    total = sum(pattern.documents for pattern in patterns)
    return RuleProfile(
        costs={
            name: max(1.0, sum(p.medians[at] * p.documents / total for p in patterns))
            for at, name in enumerate(rules)
        },
        outcomes={
            frozenset(
                name for name, broke in zip(rules, p.broken[1:]) if broke
            ): p.documents
            for p in patterns
        },
    )


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, str] = DEFAULT_RULES,
    profile: RuleProfile | None = None,
    counts: Sequence[str] = (),
) -> DataFrame:
    """Add the named ``counts``, ``kept``, and ``rejected_by``: the rule that stopped the cascade.

    Without a ``profile`` one is measured, so a document that breaks several rules may name another
    of them next time. A null text counts as empty, and is too short. A rule that gives null rejects
    nothing. Each row is judged alone and whole, repeated or not, and no rows give no rows. Other
    columns pass through, unless a result takes their name.
    """
    order = (profile or profile_rules(docs, rules, counts)).best_order()
    log.info("quality rules run in the order %s", ", ".join(order))
    steps = (
        f"WHEN {_inline_missing_counts(rules[name], counts)} THEN '{name}'"
        for name in order
    )
    judged = _with_counts(docs, counts).selectExpr(
        "*", f"CASE {' '.join(steps)} END AS rejected_by"
    )
    shown = {name: name for name in (*counts, "rejected_by")}
    return unwrap(judged, **shown, kept="rejected_by IS NULL")
