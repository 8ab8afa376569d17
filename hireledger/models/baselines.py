"""What counts as a normal time-to-hire in each department, and how sure that figure is."""

import math
import sys
from functools import reduce
from statistics import NormalDist

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from hireledger.functions.durations import MICROS_PER_HOUR, micros_to_hours
from hireledger.operators.applications import hires, with_candidate
from hireledger.scaling.quantiles import exact_quantiles
from hireledger.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLIP_SIGMAS = 3

# Split values into high and low parts in this base, as summing full squares can overflow a decimal.
_BASE = 10**9
_MOMENT_TERMS = ("1", "a", "b", "a * a", "a * b", "b * b")


def bootstrap_tth_interval(
    events: DataFrame, candidates: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """A bootstrap confidence interval around each department's median time-to-hire.

    Nothing has to be resampled. The number of draws below any value is binomial, so the median
    of a resample falls at the quantile 1/2 + Z / (2 sqrt(n)) of the data, Z being standard
    normal (Efron, "Bootstrap Methods", 1979, section 3).
    """
    half_width = f"{NormalDist().inv_cdf((1 + confidence) / 2) / 2}D / sqrt(n)"
    return exact_quantiles(
        _department_hires(events, candidates),
        ["department"],
        "tth",
        median=0.5,
        low=f"greatest(0.5D - {half_width}, 0)",
        high=f"least(0.5D + {half_width}, 1)",
    ).select(
        "department",
        expr("n AS hires"),
        micros_to_hours("median").alias("median_hours"),
        micros_to_hours("low").alias("lower_hours"),
        micros_to_hours("high").alias("upper_hours"),
    )


def clipped_tth_baseline(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each department's mean and standard deviation after three-sigma clipping converges.

    Each iteration runs one aggregation over the hires within their department's bounds and writes
    one row per department with the next bounds. Converged departments skip later iterations.
    """
    hires_df = _department_hires(events, candidates)
    initial_summary = latest_summary = materialize(
        _summarize_clipping(hires_df, rounds=0)
    )
    summaries = [initial_summary]
    while not (
        bounds := latest_summary.filter("NOT settled").select(
            "department", "low", "high"
        )
    ).isEmpty():
        inliers = hires_df.join(bounds, "department").filter("tth BETWEEN low AND high")
        latest_summary = materialize(
            _summarize_clipping(inliers, rounds=len(summaries))
        )
        summaries.append(latest_summary)
    hire_counts = initial_summary.selectExpr("department", "kept AS hires")
    return hire_counts.join(
        reduce(DataFrame.union, summaries).filter("settled"), "department"
    ).select("department", "hires", "kept", "rounds", "mean_hours", "stddev_hours")


def _department_hires(events: DataFrame, candidates: DataFrame) -> DataFrame:
    hires_df = with_candidate(hires(events), candidates, "department")
    return materialize(hires_df.select("department", "tth"))


def _summarize_clipping(hires_df: DataFrame, rounds: int) -> DataFrame:
    """Compute each department's statistics, next clipping bounds and convergence flag."""
    sums = ", ".join(f"sum(CAST({term} AS DECIMAL(28, 0)))" for term in _MOMENT_TERMS)
    clip_bounds_udf = arrow_udf(
        _compute_clip_bounds,
        "low LONG, high LONG, mean_hours DOUBLE, stddev_hours DOUBLE",
    )
    return (
        hires_df.selectExpr(
            "department", "tth", f"tth DIV {_BASE} AS a", f"tth % {_BASE} AS b"
        )
        .groupBy("department")
        .agg(
            *map(expr, [f"array({sums}) sums", "min(tth) fastest", "max(tth) slowest"])
        )
        .withColumn("spread", clip_bounds_udf("sums"))
        .selectExpr(
            "department",
            "BIGINT(sums[0]) AS kept",
            f"{rounds} AS rounds",
            "spread.mean_hours",
            "spread.stddev_hours",
            "greatest(spread.low, fastest) AS low",
            "least(spread.high, slowest) AS high",
            "spread.low <= fastest AND slowest <= spread.high AS settled",
        )
    )


def _compute_clip_bounds(sums: pa.Array) -> pa.Array:
    """Compute bounds in integer microseconds so boundary values are never misclassified."""

    def compute_stats(n: int, a: int, b: int, aa: int, ab: int, bb: int) -> tuple:
        total = a * _BASE + b
        sum_squares = aa * _BASE**2 + 2 * ab * _BASE + bb
        # The variance times n squared.
        scaled_variance = n * sum_squares - total**2
        half_width = math.isqrt(CLIP_SIGMAS**2 * scaled_variance)
        scale = n * MICROS_PER_HOUR
        low = -((half_width - total) // n)
        high = (total + half_width) // n
        return low, high, total / scale, math.sqrt(scaled_variance) / scale

    fields = {
        "low": "int64",
        "high": "int64",
        "mean_hours": "double",
        "stddev_hours": "double",
    }
    return pa.array(
        [compute_stats(*map(int, row)) for row in sums.to_pylist()], pa.struct(fields)
    )
