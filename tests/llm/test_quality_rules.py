"""Tests for the quality rule cascade. Low-quality texts are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq

from carbonloom.llm.quality_rules import (
    COUNT_EXPRS,
    RuleProfile,
    apply_rules,
    profile_rules,
)
from carbonloom.llm.queries import rule_cascade
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    assert_native_plan,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    noisy = [
        "".join(rng.choices("ab#<é \n\t", k=rng.randrange(80))) for _ in range(300)
    ]
    repeated_line = generate_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *noisy,
        f"{repeated_line}\n{generate_text(rng, 30_000)}\n{repeated_line}",
    ]
    actual = collect_sorted_rows(
        apply_rules(documents(spark, texts), counts=list(COUNT_EXPRS)),
        "doc_id",
        *COUNT_EXPRS,
    )
    assert actual == [(id, *reference_counts(text)) for id, text in enumerate(texts)]


def test_query_matches_python_reference_and_keeps_clean_documents(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    result_df = rule_cascade(spark, data_dir)
    actual = {id: rest for id, *rest in collect_sorted_rows(result_df)}
    for id, text in zip(table["doc_id"], table["text"]):
        counts = reference_counts(text)
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        is_clean = not counts[2] and "!!" not in text
        assert actual[id][:6] == [*counts, failed]
        assert actual[id][6] == (is_clean and not failed) or 2 * counts[3] > text.count(
            "\n"
        )
    assert_native_plan(result_df)


def test_each_defect_is_rejected_by_the_matching_rule(spark):
    clean = generate_text(random.Random(2), 120)
    text_by_rule = {
        None: clean,
        "too_short": "Far too few words here.",
        "repetitive": f"{clean} {clean}",
        "symbol_heavy": clean.replace(" ", "# "),
        "odd_word_length": clean.replace(" ", "unbrokenrunofletters "),
        "repeated_lines": clean + "\nmenu" * 6,
        "exclaiming": clean.replace(" ", "! "),
        "shouting": clean.upper(),
        "mostly_digits": " ".join(str(1000 + n) for n in range(100)),
        "trailing_off": clean.replace(" ", "... ", 30),
        "filler_text": f"Lorem ipsum {clean}",
    }
    actual = collect_sorted_rows(
        apply_rules(documents(spark, text_by_rule.values())),
        "doc_id",
        "rejected_by",
        "kept",
    )
    assert [row[1:] for row in actual] == [
        (rule, rule is None) for rule in text_by_rule
    ]


def test_rule_ordering_ignores_rows_rejected_by_earlier_rules():
    costs = {"dear": 50, "twin": 2, "cheap": 1, "other": 4, "idle": 3}
    outcomes = {
        frozenset({"cheap", "twin", "dear"}): 40,
        frozenset({"other", "dear"}): 10,
        frozenset({"dear"}): 20,
    }
    assert RuleProfile(costs, outcomes).best_order() == [
        "cheap",
        "other",
        "dear",
        "twin",
        "idle",
    ]


def test_profiling_orders_equivalent_rules_by_cost(spark):
    rules = {
        "dear": "regexp_count(repeat(text, 20), '[a-z]') > 0",
        "cheap": "n_words > 0",
    }
    profile = profile_rules(
        documents(spark, [generate_text(random.Random(3), 200)] * 60 + [""] * 5), rules
    )
    assert profile.outcomes == {frozenset(rules): 60, frozenset(): 5}
    assert profile.best_order() == ["cheap", "dear"]


def test_cascade_short_circuits_on_first_failed_rule(spark):
    rules = {"trap": "raise_error('reached') IS NULL", "first": "n_words < 5"}
    profile = RuleProfile({"trap": 9, "first": 1}, {})
    assert collect_sorted_rows(
        apply_rules(documents(spark, ["a b"]), rules, profile), "kept"
    ) == [(False,)]


def test_counts_are_not_computed_for_skipped_rules(spark, monkeypatch):
    monkeypatch.setitem(COUNT_EXPRS, "n_repeat_words", "bigint(raise_error(text))")
    rules = {"repetitive": "n_repeat_words > 0", "too_short": "n_words < 5"}
    profile = RuleProfile({"repetitive": 9, "too_short": 1}, {})
    result_df = apply_rules(documents(spark, ["a b"]), rules, profile)
    assert collect_sorted_rows(result_df, "rejected_by") == [("too_short",)]


def test_handles_null_and_duplicate_ids_clashing_columns_and_empty_input(spark):
    docs = make_df(
        spark, "doc_id bigint, text string", [(None, "a"), (1, "a b"), (1, "a b")]
    )
    result_df = apply_rules(with_clashing_columns(docs), counts=["n_words"])
    assert collect_sorted_rows(result_df, "doc_id", "n_words") == [
        (1, 2),
        (1, 2),
        (None, 1),
    ]
    assert_columns_preserved(result_df, "kept", "n_words")
    assert apply_rules(docs.limit(0)).isEmpty()
