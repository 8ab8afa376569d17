"""Exact integer sums and rounding, unaffected by partitioning or floating-point error."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exact_sum(micros: str) -> Column:
    """Aggregate microsecond durations into an exact decimal sum.

    A single 64-bit sum overflows at about 14 million hires, and a decimal sum takes twice as long.
    Summing whole seconds and remainders separately scales to trillions of rows.
    """
    return expr(
        f"CAST(CAST(sum({micros} DIV 1000000) AS DECIMAL(19, 0)) * 1000000"
        f" + sum({micros} % 1000000) AS DECIMAL(28, 0))"
    )


def percent(numerator: str, denominator: str) -> Column:
    """Return the unrounded percentage, or null if `denominator` is 0."""
    return expr(f"try_divide(100D * ({numerator}), {denominator})")


def round_ratio_half_up(numerator: str, denominator: str) -> Column:
    """Round an integer ratio to one decimal, ties away from zero; null if `denominator` is 0."""
    twentieths, _ = _divmod_twentieths_sql(numerator, denominator)
    return expr(f"({twentieths} - {twentieths} DIV 2) / 10")


def round_ratio_half_even(numerator: str, denominator: str) -> Column:
    """Round an integer ratio to one decimal, ties to even; null if `denominator` is 0."""
    twentieths, remainder = _divmod_twentieths_sql(numerator, denominator)
    return expr(
        f"if({remainder} = 0, BIGINT(rint({twentieths} / 2)), {twentieths} - {twentieths} DIV 2)"
        " / 10"
    )


def _divmod_twentieths_sql(numerator: str, denominator: str) -> tuple[str, str]:
    """Build SQL for the quotient in twentieths, truncated toward zero, and the remainder."""
    scaled = f"(CAST({numerator} AS DECIMAL(34, 0)) * 20)"
    divisor = f"nullif(CAST({denominator} AS DECIMAL(34, 0)), 0)"
    return f"({scaled} DIV {divisor})", f"({scaled} % {divisor})"
