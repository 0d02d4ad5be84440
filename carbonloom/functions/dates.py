"""UTC date expressions that are independent of the session time zone."""


def _epoch_day(timestamp: str) -> str:
    return f"int(floor(unix_seconds({timestamp}) / 86400))"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date({_epoch_day(timestamp)})"


def utc_week_start(timestamp: str) -> str:
    """Return the Monday that starts a timestamp's UTC week. Epoch day 0 was a Thursday."""
    day = _epoch_day(timestamp)
    return f"date_from_unix_date({day} - pmod({day} + 3, 7))"
