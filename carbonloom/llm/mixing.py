"""Mixing sources to target weights by systematic sampling (Madow, 1949).

Within a source, documents get consecutive intervals whose length is their expected number of
copies. The intervals are shifted by one random offset, and a document is sampled once per integer
in its interval, so 2.3 expected copies always yields two or three. Because documents are sorted by
size, a source deviates from its target by less than the size of its largest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from carbonloom.llm.expressions import double_array_literal, word_count
from carbonloom.llm.rows import unwrap, wrap
from carbonloom.operators.keys import aggregate, join_nullsafe
from carbonloom.operators.ordering import number_rows, running_totals
from carbonloom.runtime import materialize

# Adds ``weight`` to a table with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Salt each (source, size) key to limit skew, for example from a large group of duplicates.
_NUM_SALTS = 1024

# Decimal prefix sums are exact, so they do not depend on partitioning.
_COPIES_TYPE = "decimal(20, 15)"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name; the ``None`` key matches a null source."""
    weight = lit(float(default))
    for name, value in weights.items():
        weight = when(col("source").eqNullSafe(name), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.selectExpr("*", "source IS NULL AS unnamed")
        return number_rows(flagged, ["unnamed", "source"]).selectExpr(
            *sources.columns,
            f"{double_array_literal(weights)}[int((row_no - 1) % {len(weights)})] AS weight",
        )

    return assign_weights


def with_source_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``source_size`` and ``weight``.

    A budget of ``share`` times the total size is allocated by weight. Each source is capped at
    ``max_copies`` times its size, and the excess is redistributed (water-filling). Sources hit the
    cap in order of size per weight, so the final allocation per unit weight is the maximum of
    remaining budget over remaining weight across all prefixes of capped sources.
    """
    weighted = sources.filter("weight > 0").selectExpr(
        "*", "source_size / weight AS room"
    )
    amounts = {"size": "source_size", "weight": "weight"}
    budget = share * sources.agg(F.sum("source_size")).scalar()
    remaining = budget - max_copies * expr("size_so_far - source_size")
    per_weight = remaining / expr("weight_in_all - weight_so_far + weight")
    [scale] = (
        running_totals(weighted, amounts, ["room", "source"])
        .agg(F.max(per_weight))
        .first()
    )
    target = f"least(double({max_copies:d} * source_size), {scale or 0.0!r}D * greatest(weight, 0))"
    return sources.selectExpr("*", f"{target} AS target")


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    size: str = word_count("text"),
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, and the ``copies`` to sample.

    ``size`` is a SQL expression for document size. Null and empty texts have size 0 and are sampled
    at their source's rate; a source of size 0 yields no copies. A null source is its own group.
    Duplicate rows count as separate documents, and ties in size are broken by the hash of
    ``doc_id``. Results are deterministic for a given ``seed``. Empty input gives empty output.
    Other columns pass through unless an output column has the same name.
    """
    rows = wrap(
        docs,
        source="source",
        size=f"coalesce(bigint({size}), 0)",
        turn=f"xxhash64({seed:d}, doc_id)",
    ).selectExpr("*", f"pmod(turn, {_NUM_SALTS}) AS salt")
    blocks = materialize(rows.groupBy("source", "size", "salt").count())
    source_sizes = aggregate(blocks, ["source"], "sum(size * count) AS source_size")
    targets = with_source_targets(
        materialize(weighting(source_sizes)), share, max_copies
    ).selectExpr(
        "*",
        f"cast(coalesce(try_divide(target, source_size), 0) AS {_COPIES_TYPE}) AS rate",
    )

    block_rates = join_nullsafe(blocks, targets, ["source"])
    cumulative = running_totals(
        block_rates, {"copies": "rate * int(count)"}, ["size", "salt"], ["source"]
    )
    offset = (
        f"int(pmod(xxhash64({seed:d}, 'offset', source), 1000000000)) * 0.000000001"
    )
    # A non-null key lets the window and the join below share one shuffle of the documents.
    label_expr = "nvl2(source, '+' || source, '') AS label"
    block_keys = ["label", "size", "salt"]
    block_starts = cumulative.selectExpr(
        label_expr,
        "size",
        "salt",
        "source_size",
        "target",
        "rate",
        f"cast(copies_so_far AS decimal(30, 15)) - rate * int(count) + {offset} AS block_start",
    )
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(block_keys)} ORDER BY turn)"
    )
    intervals = (
        rows.selectExpr("*", label_expr)
        .selectExpr("*", f"{row_number} AS place")
        .join(block_starts, block_keys, "left")
        .selectExpr("*", "block_start + rate * place AS reach")
    )
    return unwrap(
        intervals,
        size="size",
        source_size="source_size",
        target="target",
        copies="int(floor(reach) - floor(reach - rate))",
    )


def mix_sources(docs: DataFrame, weighting: Weighting, **options) -> DataFrame:
    """Replicate each row as many times as ``plan_mix`` specifies, with a 0-based ``copy`` index."""
    rows = wrap(docs, doc_id="doc_id", source="source", text="text")
    planned = plan_mix(rows, weighting, **options)
    copies = planned.selectExpr(
        "row", "posexplode(array_repeat(0, copies)) AS (copy, unused)"
    )
    return unwrap(copies, copy="copy")
