"""Strict casts from JSON text: malformed values become null instead of being coerced."""

AMOUNT_TYPE = "decimal(36,18)"

_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_PLAIN_DECIMAL_PATTERN = r"^[0-9]++\.?+[0-9]*+\z"
_NUMBER_PATTERN = r"^ *+[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"


def to_int(text: str) -> str:
    """Cast an integer literal to a 32-bit int; other values, such as ``2021.0``, become null."""
    return (
        f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS int) END"
    )


def to_double(text: str) -> str:
    """Cast to a finite double; values such as ``NaN`` and ``0,42`` become null."""
    value = f"try_cast({text} AS double)"
    return f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND abs({value}) < double('inf') THEN {value} END"


def to_amount(text: str) -> str:
    """Cast to a decimal below 1e18 in magnitude, rounded half away from zero to 18 places.

    Tiny values in scientific notation short-circuit to zero, because the cast would otherwise
    expand an input like ``1e-999999999`` in full.
    """
    value = f"try_cast({text} AS {AMOUNT_TYPE})"
    return f"""CASE
        WHEN {text} RLIKE r'{_PLAIN_DECIMAL_PATTERN}' THEN {value}
        WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN if(abs(try_cast({text} AS double)) < 1e-19, 0, {value})
    END"""


CASTS = {"int": to_int, "double": to_double, AMOUNT_TYPE: to_amount}
