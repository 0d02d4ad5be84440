"""Skew-resistant row numbering, running totals and run detection for large groups.

A regular window sorts an entire group in one task. These operators partition the rows into blocks,
apply the window within each block, and combine the results using one summary row per block.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from carbonloom.operators.keys import aggregate, join_nullsafe
from carbonloom.runtime import materialize, staged

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def _build_over_clause(
    partition_cols: Sequence[str], order_cols: Sequence[str] = (), frame: str = ""
) -> str:
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    order_by = f"ORDER BY {', '.join(order_cols)}" if order_cols else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def build_range_predicates(df: DataFrame, column: str, num_ranges: int) -> list[str]:
    """Build predicates that split an integer column into consecutive ranges of similar row count.

    The predicates are simple comparisons, so pushdown can skip Parquet row groups outside a range.
    """
    quantiles = (
        df.approxQuantile(column, [n / num_ranges for n in range(num_ranges)], 0.01)
        or [0] * num_ranges
    )
    bounds = [
        -(2**63),
        *(min(int(quantile) + 1, 2**63 - 1) for quantile in quantiles[1:]),
        2**63,
    ]
    return [
        f"{column} >= {start}L AND {column} <= {end - 1}L"
        for start, end in pairwise(bounds)
    ]


def _assign_range_blocks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition by ``columns`` into blocks of similar size and add their id as ``_block``.

    The range boundaries are sampled, so they are nondeterministic across evaluations.
    """
    return df.repartitionByRange(*columns).withColumn("_block", spark_partition_id())


def _windowed_running_totals(
    df: DataFrame,
    measures: Mapping[str, str],
    order_cols: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute running totals with a regular window, which processes each group in one task."""
    running_window = _build_over_clause(group_cols, order_cols, _CUMULATIVE_FRAME)
    group_window = _build_over_clause(group_cols)
    return df.selectExpr(
        "*",
        *(
            f"sum({expr}) {running_window} AS {name}_so_far"
            for name, expr in measures.items()
        ),
        *(
            f"sum({expr}) {group_window} AS {name}_in_all"
            for name, expr in measures.items()
        ),
    )


def _repartition_by_block(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition directly by block id, since hashing so few ids would skew the partitions."""
    return df.repartitionById(num_partitions, "_block")


def running_totals(
    df: DataFrame,
    measures: Mapping[str, str],
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a running total (``<name>_so_far``) and group total (``<name>_in_all``) per measure.

    Measures must be non-null and are summed within each ``group_cols`` group. ``df`` is read a
    second time to sample range boundaries, so materialize it first if it is expensive to compute.
    """
    block_keys = [*group_cols, "_block"]
    max_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = _repartition_by_block(
        _assign_range_blocks(df, [*group_cols, *order_cols]), max_blocks
    )
    local_totals = materialize(
        _windowed_running_totals(
            partitioned, {**measures, "_place": "1"}, order_cols, block_keys
        )
    )

    block_totals = local_totals.filter("_place_so_far = 1").selectExpr(
        *block_keys, *(f"{name}_in_all AS _{name}" for name in measures)
    )
    block_measures = {"_pieces": "1"} | {f"_{name}": f"_{name}" for name in measures}
    # Keep only groups that span blocks: at most two rows per block, so safe to broadcast.
    offsets = _windowed_running_totals(
        block_totals, block_measures, ["_block"], group_cols
    ).filter("_pieces_in_all > 1")
    return join_nullsafe(
        local_totals, broadcast(offsets), block_keys, "left"
    ).selectExpr(
        *df.columns,
        *(
            f"{name}_{suffix} + coalesce(_{name}_{suffix} - _{name}, 0) AS {name}_{suffix}"
            for suffix in ("so_far", "in_all")
            for name in measures
        ),
    )


def number_rows(
    df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``row_no`` within each ``group_cols`` group, ordered by ``order_cols``."""
    counted = running_totals(df, {"rows": "1"}, order_cols, group_cols)
    return counted.drop("rows_in_all").withColumnRenamed("rows_so_far", "row_no")


def number_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``row_no`` ordered by a unique integer ``id_col``, for rows that are costly to shuffle.

    The ids are encoded as a bitmap with 64 consecutive ids per word, and only the words are sorted
    and counted. The rows are not shuffled as long as Spark can broadcast the bitmap.
    """
    with_masks = df.selectExpr(
        "*",
        f"shiftright(bigint({id_col}), 6) AS _word",
        f"shiftleft(-1L, int({id_col} & 63)) AS _from_own",
    )
    bitmap = aggregate(
        with_masks, ["_word"], "bit_or(_from_own ^ shiftleft(_from_own, 1)) AS _bits"
    )
    with staged(df.sparkSession, bitmap) as staged_bitmap:
        counted = running_totals(staged_bitmap, {"_ids": "bit_count(_bits)"}, ["_word"])
        lookup = materialize(counted.drop("_ids_in_all"))
    return with_masks.join(lookup, "_word").selectExpr(
        *df.columns, "_ids_so_far - bit_count(_bits & _from_own) + 1 AS row_no"
    )


def number_keys(
    materialized_df: DataFrame, key_col: str, num_buckets: int
) -> tuple[DataFrame, int]:
    """Return the rows with a gapless, deterministic ``row_no`` in hash order, and the row count.

    Blocks match the buckets of a table with ``num_buckets`` buckets on the unique ``key_col``, so
    writing to that table produces one file per bucket. Only bucket sizes are collected.
    """
    hashed = materialized_df.selectExpr(
        "*", f"pmod(hash({key_col}), {num_buckets:d}) AS _block"
    )
    bucket_sizes = dict(hashed.groupBy("_block").count().collect())
    *offsets, row_count = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(num_buckets)), initial=0
    )
    offset_expr = f"from_json('{offsets}', 'array<bigint>')[_block]"
    numbered = _repartition_by_block(hashed, num_buckets).selectExpr(
        *materialized_df.columns,
        f"{offset_expr} + row_number() {_build_over_clause(['_block'], [key_col])} AS row_no",
    )
    return numbered, row_count


def collapse_value_runs(
    df: DataFrame, key_col: str, time_col: str, tiebreak_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null value (gaps and islands).

    Returns ``key_col``, ``run_no`` (1-based), ``value_col``, ``row_count``, ``starts`` (the time of
    the run's first row) and ``ends`` (the start of the next run, or null for the last run).
    """
    block_keys = [key_col, "_block"]
    time_window = _build_over_clause(block_keys, [time_col, tiebreak_col])
    with staged(
        df.sparkSession, df.select(key_col, time_col, tiebreak_col, value_col)
    ) as projected:
        with_run_ids = (
            _assign_range_blocks(projected, [key_col, time_col, tiebreak_col])
            .selectExpr(
                "*", f"int(NOT {value_col} <=> lag({value_col}) {time_window}) AS _new"
            )
            .selectExpr(
                "*",
                f"sum(_new) {_build_over_clause(block_keys, [time_col, tiebreak_col], _CUMULATIVE_FRAME)} AS _run",
            )
        )
        runs = materialize(
            aggregate(
                with_run_ids,
                [*block_keys, "_run"],
                f"first({value_col}) AS {value_col}",
                f"min({time_col}) AS starts",
                "count(*) AS row_count",
            ).selectExpr(
                "*", f"lead(starts) {_build_over_clause(block_keys, ['_run'])} AS ends"
            )
        )

    block_window = _build_over_clause([key_col], ["_block"])
    # As in running_totals, broadcast only keys that span blocks. A run may cross a block boundary.
    offsets = (
        aggregate(
            runs,
            block_keys,
            "max(_run) AS _runs",
            "min(starts) AS _opens",
            f"min_by({value_col}, _run) AS _first",
            f"max_by({value_col}, _run) AS _last",
        )
        .selectExpr(
            *block_keys,
            "_runs",
            f"int(_first <=> lag(_last) {block_window}) AS _goes_on",
            f"lead(_opens) {block_window} AS _next_opens",
            f"count(*) {_build_over_clause([key_col])} AS _pieces",
        )
        .filter("_pieces > 1")
        .selectExpr(
            *block_keys,
            "_next_opens",
            f"sum(_runs - _goes_on) {_build_over_clause([key_col], ['_block'], _CUMULATIVE_FRAME)} - _runs AS _before",
        )
    )
    numbered = join_nullsafe(runs, broadcast(offsets), block_keys, "left").selectExpr(
        "*", "_run + coalesce(_before, 0) AS run_no"
    )
    return aggregate(
        numbered,
        [key_col, "run_no"],
        f"first({value_col}) AS {value_col}",
        "sum(row_count) AS row_count",
        "min(starts) AS starts",
        "max_by(coalesce(ends, _next_opens), _block) AS ends",
    )
