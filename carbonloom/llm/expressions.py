"""Builders for SQL expressions that scale to long strings and large arrays."""

from collections.abc import Iterable

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text_expr: str) -> str:
    """Build SQL that splits ``text_expr`` into words. Null input yields an empty array."""
    return f"regexp_extract_all(coalesce({text_expr}, ''), r'{WORD_PATTERN}', 0)"


def word_count(text_expr: str) -> str:
    return f"bigint(size({split_words(text_expr)}))"


def let(name: str, value_expr: str, body_expr: str) -> str:
    """Build SQL that evaluates ``value_expr`` once and binds it to ``name`` in ``body_expr``.

    The optimizer may inline a projected column into a lambda, where it would be re-evaluated for
    every element. It never inlines a value bound this way.
    """
    return f"transform(array({value_expr}), {name} -> {body_expr})[0]"


def prefix_scan(array_expr: str, combine_expr: str) -> str:
    """Build SQL for an inclusive prefix scan over an array of non-negative integers.

    Uses recursive doubling, which takes ``O(n log n)`` operations. ``combine_expr`` combines the
    operands ``earlier`` and ``later``; for example, ``"earlier + later"`` gives prefix sums.
    """
    earlier_expr = "coalesce(get(so_far, place - shiftleft(1, step)), 0)"
    return let(
        "numbers",
        array_expr,
        f"""aggregate(sequence(0, int(log2(size(numbers) + 1))), numbers, (so_far, step) ->
            transform(so_far, (later, place) -> {combine_expr.replace("earlier", earlier_expr)}))""",
    )


def count_characters(text_expr: str, characters: Iterable[str]) -> str:
    """Build SQL that counts occurrences of the ASCII ``characters``.

    Uses literal byte searches, which are much faster than a regex.
    """
    stripped_expr = text_expr
    for character in characters:
        stripped_expr = f"replace({stripped_expr}, chr({ord(character)}))"
    return f"bigint(octet_length({text_expr}) - octet_length({stripped_expr}))"


def double_array_literal(values: Iterable[float]) -> str:
    """Build an ``array<double>`` literal without loss of precision."""
    return f"cast(array({', '.join(f'{float(value)!r}D' for value in values)}) AS array<double>)"
