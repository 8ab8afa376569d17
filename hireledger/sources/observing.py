"""Collect DataFrame metrics during a write to avoid a second scan."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr


def write_with_metrics[Written](
    df: DataFrame, write_fn: Callable[[DataFrame], Written], **metrics: Column | str
) -> tuple[Written, dict]:
    """Call `write_fn` on `df` and return its result along with the observed aggregate metrics.

    `write_fn` must evaluate the DataFrame exactly once and must not shuffle it. This keeps metric
    collection in the write stage, where Spark counts each partition once, even on task retries.
    """
    observation = Observation()
    exprs = [
        (expr(m) if isinstance(m, str) else m).alias(name)
        for name, m in metrics.items()
    ]
    write_result = write_fn(df.observe(observation, *exprs))
    return write_result, observation.get
