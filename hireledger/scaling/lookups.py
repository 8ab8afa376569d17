"""Broadcast hints that avoid shuffling wide rows when the lookup table's row count is small."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

BROADCAST_LIMIT_SETTING = "spark.hireledger.maxBroadcastRows"
DEFAULT_BROADCAST_LIMIT = 500_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and mark it for broadcast if it is within the limit.

    Larger inputs fall back to a shuffle join, where adaptive execution can split hot keys.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return broadcast(df) if df.count() <= limit else df
