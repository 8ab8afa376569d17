"""Elapsed time between TIMESTAMP_NTZ values.

Durations are computed by subtracting timestamps to get an interval. `timestampdiff` would convert
them through the session time zone and lose an hour inside a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_HOUR = 3_600_000_000


def elapsed_micros(start: str, end: str) -> Column:
    """Return the exact microseconds from `start` to `end`, or null if either is null."""
    interval = f"({end} - {start})"
    seconds = f"CAST({interval} AS BIGINT)"
    fraction = (
        f"CAST(({interval} - CAST({seconds} AS INTERVAL SECOND)) * 1000000 AS BIGINT)"
    )
    return expr(f"{seconds} * 1000000 + {fraction}")


def elapsed_hours(start: str, end: str) -> Column:
    """Return the unrounded hours from `start` to `end`."""
    return elapsed_micros(start, end) / MICROS_PER_HOUR


def elapsed_centihours(start: str, end: str) -> Column:
    """Return elapsed time in whole hundredths of an hour, rounding ties away from zero."""
    return _elapsed_rounded_units(start, end, unit_seconds=36)


def rounded_hours(start: str, end: str, decimals: int = 2) -> Column:
    """Return elapsed hours to `decimals` places (0 to 2), rounding ties away from zero."""
    if decimals not in (0, 1, 2):
        raise ValueError(f"decimals must be 0, 1 or 2, not {decimals}")
    return _elapsed_rounded_units(start, end, 3600 // 10**decimals) / 10**decimals


def _elapsed_rounded_units(start: str, end: str, unit_seconds: int) -> Column:
    half_units = f"(CAST({end} - {start} AS BIGINT) DIV {unit_seconds // 2})"
    return expr(f"{half_units} - {half_units} DIV 2")


def micros_to_hours(micros: str) -> Column:
    """Convert microseconds to unrounded hours."""
    return expr(f"({micros}) / {MICROS_PER_HOUR}")


def mean_hours(total_micros: str, count: str) -> Column:
    """Return the unrounded mean duration in hours, or null if `count` is 0."""
    return expr(f"try_divide(DOUBLE({total_micros}), {count}) / {MICROS_PER_HOUR}")
