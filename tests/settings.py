"""Helpers for temporarily overriding Spark configuration in tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Set Spark config options, then reset them to defaults (not previous values) on exit."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
