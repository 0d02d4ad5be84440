"""Test the generic operators against brute-force results on skewed data."""

import random
import statistics
from itertools import accumulate, groupby

import pytest

from carbonloom.operators.components import connected_components
from carbonloom.operators.keys import first_per_key, join_nullsafe
from carbonloom.operators.medians import exact_medians
from carbonloom.operators.ordering import (
    number_keys,
    number_rows,
    running_totals,
    collapse_value_runs,
)
from tests.builders import make_df, collect_sorted_rows

KEYS = ["a", "hot", "m", None, "z"]


def make_skewed_rows(values):
    rng = random.Random(1)
    return [
        (rng.choices(KEYS, [1, 30, 1, 6, 1])[0], n, rng.choice(values))
        for n in range(500)
    ]


def test_running_totals(spark, any_size):
    rows = make_skewed_rows(range(5))
    result_df = running_totals(
        make_df(spark, "k string, n int, v int", rows), {"v": "v"}, ["n"], ["k"]
    )
    expected = []
    for key in KEYS:
        key_rows = [row for row in rows if row[0] == key]
        totals = list(accumulate(row[2] for row in key_rows))
        expected += [
            (row[1], total, totals[-1]) for row, total in zip(key_rows, totals)
        ]
    assert collect_sorted_rows(result_df, "n", "v_so_far", "v_in_all") == sorted(
        expected
    )


def test_number_rows_assigns_consecutive_numbers(spark, any_size):
    ids = sorted(random.Random(2).sample(range(-(2**61), 2**61), 300))
    result_df = number_rows(
        make_df(spark, "id bigint", [(id,) for id in reversed(ids)]), ["id"]
    )
    assert collect_sorted_rows(result_df, "row_no", "id") == list(
        enumerate(ids, start=1)
    )
    assert number_rows(make_df(spark, "id bigint", []), ["id"]).isEmpty()


def test_number_keys_is_independent_of_partitioning(spark, any_size):
    keys_df = make_df(
        spark, "k string", [(None,), ("",), *((f"k{n}",) for n in range(98))]
    )
    coalesced_rows = collect_sorted_rows(
        number_keys(keys_df.coalesce(1), "k", 7)[0], "row_no", "k"
    )
    numbered_df, count = number_keys(keys_df.repartition(3), "k", 7)
    repartitioned_rows = collect_sorted_rows(numbered_df, "row_no", "k")
    assert coalesced_rows == repartitioned_rows and count == 100
    assert [row_no for row_no, _ in repartitioned_rows] == list(range(1, 101))


@pytest.mark.parametrize("values", ["x", "xy", "x" * 40 + "y"])
def test_value_runs_are_merged_across_blocks(spark, in_blocks, values):
    rows = [(key or "", n // 3, n, value) for key, n, value in make_skewed_rows(values)]
    result_df = collapse_value_runs(
        make_df(spark, "k string, t int, n int, v string", rows), "k", "t", "n", "v"
    )
    expected = []
    for key, key_rows in groupby(sorted(rows), key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[3])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        for run_no, (run, end) in enumerate(zip(runs, ends), start=1):
            expected.append((key, run_no, run[0][3], len(run), run[0][1], end))
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("values", [[1.0, 2.0, None], [n / 7 for n in range(1000)]])
def test_medians_are_exact(spark, any_size, values):
    rows = make_skewed_rows(values)
    result_df = exact_medians(
        make_df(spark, "k string, n int, v double", rows), ["k"], "v"
    )
    groups = {
        key: [v for k, _, v in rows if k == key and v is not None] for key in KEYS
    }
    assert set(collect_sorted_rows(result_df)) == {
        (k, statistics.median(vs), len(vs)) for k, vs in groups.items()
    }


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(4).sample(range(300), 300)
    star = [(1400, leaf) for leaf in range(1000, 1400)]
    edges = [*zip(chain, chain[1:]), *star, (2000, 2000), (3001, 3000), (3000, 3001)]
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(range(1001, 1401), 1000)
    actual = collect_sorted_rows(
        connected_components(make_df(spark, "a int, b int", edges))
    )
    assert actual == [*expected.items(), (3001, 3000)]


def test_first_per_key_keeps_entire_row(spark):
    df = make_df(
        spark,
        "k string, n int, v string",
        [("a", 2, "x"), ("a", 1, None), ("A", 3, "y")],
    )
    assert collect_sorted_rows(first_per_key(df, ["k"], ["n"])) == [
        ("A", 3, "y"),
        ("a", 1, None),
    ]


def test_join_nullsafe_matches_null_but_not_empty_string(spark):
    left_df = make_df(spark, "k string", [(None,), ("",)])
    right_df = make_df(spark, "k string, v int", [(None, 1)])
    assert collect_sorted_rows(join_nullsafe(left_df, right_df, ["k"], "left")) == [
        ("", None),
        (None, 1),
    ]
