"""UTC date and hour expressions, independent of the session time zone."""

from __future__ import annotations

MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _floor_micros(timestamp: str, unit_micros: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {unit_micros}))"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp as ``YYYY-MM-DD``."""
    epoch_days = f"CAST({_floor_micros(timestamp, _MICROS_PER_DAY)} DIV {_MICROS_PER_DAY} AS INT)"
    return f"CAST(date_from_unix_date({epoch_days}) AS STRING)"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_micros({_floor_micros(timestamp, _MICROS_PER_HOUR)})"
