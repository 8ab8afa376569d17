"""String expression helpers."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def abbreviate(text: str, length: int) -> Column:
    """Truncate a hash or ID to `length` characters and append an ellipsis for display."""
    return expr(f"concat(left({text}, {length}), '…')")


def trim_and_lower_ascii(text: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other letters unchanged."""
    trimmed = f"trim({text})"
    lowercased = (
        f"translate({trimmed}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return expr(
        f"if(octet_length({text}) = length({text}), lower({trimmed}), {lowercased})"
    )


def to_sql_literals(values: Iterable[str]) -> str:
    """Format constant strings as comma-separated SQL literals, without escaping."""
    return ", ".join(f"'{value}'" for value in values)
