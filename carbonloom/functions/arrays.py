"""Array expressions."""

from collections.abc import Mapping


def names_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, in alphabetical order."""
    elements = ", ".join(
        f"if({conditions[name]}, '{name}', '')" for name in sorted(conditions)
    )
    return f"array_remove(array({elements}), '')"
