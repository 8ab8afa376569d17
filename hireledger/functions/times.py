"""Parse, format and bucket TIMESTAMP_NTZ values independently of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, rlike, when

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?\z"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime in whole seconds, as stored in the tables."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def time_literal(timestamp: datetime) -> str:
    """Build a TIMESTAMP_NTZ SQL literal, converting timezone-aware values to UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ'{timestamp.isoformat()}'"


def period_literals(first_day: date, last_day: date) -> tuple[str, str]:
    """Build SQL DATE literals for the first and last day of a date range."""
    if last_day < first_day:
        raise ValueError(
            f"the period ends on {last_day}, before it starts on {first_day}"
        )
    return f"DATE'{first_day}'", f"DATE'{last_day}'"


def parse_iso_timestamp(text: str) -> Column:
    """Parse a strict ISO timestamp, normalizing any offset to UTC; null for invalid input."""
    sign = f"CASE substr({text}, -6, 1) WHEN '+' THEN 1 WHEN '-' THEN -1 END"
    minutes = f"try_cast(substr({text}, -5, 2) AS INT) * 60 + try_cast(substr({text}, -2) AS INT)"
    offset = f"coalesce({sign} * ({minutes}), 0) * INTERVAL 1 MINUTE"
    # The cast validates the calendar date and drops the offset without applying it.
    return when(
        rlike(text, lit(_ISO_TIMESTAMP_PATTERN)),
        expr(f"try_cast({text} AS TIMESTAMP_NTZ) - {offset}"),
    )


def format_iso_timestamp(timestamp: str) -> Column:
    """Format as YYYY-MM-DDTHH:MM:SS, adding six fractional digits if the fraction is nonzero."""
    text = f"replace(STRING({timestamp}), ' ', 'T')"
    dot_position = f"instr({text}, '.')"
    return expr(
        f"if({dot_position} = 0, {text}, rpad({text}, {dot_position} + 6, '0'))"
    )


def week_start(timestamp: str) -> Column:
    """Return the Monday on or before `timestamp`."""
    return expr(f"trunc(DATE({timestamp}), 'week')")


def week_label(timestamp: str) -> Column:
    """Format a Monday-based week, e.g. 2025-W07. Days before the year's first Monday are W00."""
    day = f"DATE({timestamp})"
    week = f"(dayofyear({day}) + 6 - weekday({day})) DIV 7"
    return expr(
        f"if({day} IS NULL, NULL, format_string('%04d-W%02d', year({day}), {week}))"
    )


def time_bucket(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing `timestamp`."""
    return expr(
        f"CAST({timestamp} - TIMESTAMP_NTZ'0000-01-01' AS BIGINT) DIV {bucket_seconds}"
    )
