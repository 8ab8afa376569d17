"""Null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, using null-safe equality on the join keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), expr(join_condition), how
    )
    return joined_df.drop(*right_aliases.values())
