"""A top-down forecast of daily applications.

Weekly seasonality and trend are estimated across all departments, where the signal-to-noise ratio
is higher. The total is then allocated to each department according to its recent share.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hireledger.operators.applications import with_candidate
from hireledger.sources.scratch import materialize

LEVEL_WEEKS = 4
SHARE_HALF_LIFE_DAYS = 42
# Seasonality and trend use the full history, exponentially weighted with this half-life.
PATTERN_HALF_LIFE_WEEKS = 26

# Pseudocount added to each weekday so sparse data does not produce spurious seasonality.
_WEEKDAY_PRIOR = 10


def forecast_applications(
    events: DataFrame, candidates: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return daily forecasts and actuals per department, fitted on data before `start_date`."""
    daily_counts = materialize(
        with_candidate(
            events.filter("application_time IS NOT NULL"), candidates, "department"
        )
        .groupBy(
            "department", expr(f"datediff(application_time, DATE'{start_date}') AS day")
        )
        .agg(expr("count(*) AS n"))
    )
    history = daily_counts.filter("day < 0").groupBy("day").sum("n").collect()
    totals = ", ".join(
        f"DOUBLE('{total}')"
        for total in _forecast_daily_totals(dict(history), horizon_days)
    )
    # Clamp the exponent so the weight of very old applications does not underflow to zero.
    recency_weight = f"pow(2, greatest(day / {SHARE_HALF_LIFE_DAYS}, -100))"
    departments = (
        daily_counts.groupBy("department")
        .agg(
            expr(f"sum(if(day < 0, n * {recency_weight}, NULL)) AS weight"),
            expr(
                f"collect_list(if(day BETWEEN 0 AND {horizon_days - 1}, (day, n), NULL)) AS observed"
            ),
        )
        .filter("weight IS NOT NULL")
    )
    return (
        departments.withColumn(
            "all_weight", departments.selectExpr("sum(weight)").scalar()
        )
        .selectExpr("*", f"posexplode(array({totals})) AS (day, total)")
        .selectExpr(
            "department",
            f"DATE'{start_date}' + day AS forecast_date",
            "total * weight / all_weight AS forecast",
            "nvl(try_element_at(map_from_entries(observed), day), 0) AS actual",
        )
    )


def _forecast_daily_totals(history: dict[int, int], horizon_days: int) -> np.ndarray:
    """Forecast daily totals from day 0 onward, given past counts keyed by negative day offset."""
    history_days = -min(history, default=-1)
    if history_days < 7:
        return np.full(horizon_days, sum(history.values()) / history_days)
    day_offsets = np.arange(-history_days // 7 * 7, 0).reshape(-1, 7)
    counts = np.zeros(day_offsets.shape)
    is_observed = day_offsets >= -history_days
    counts.put(list(history), list(history.values()))
    # Clamp the exponent so the weight of very old weeks does not underflow to zero.
    weights = np.exp2(np.maximum(day_offsets[:, 0] / 7 / PATTERN_HALF_LIFE_WEEKS, -100))

    exposure = weights @ is_observed
    weekday_counts = weights @ counts * exposure.max() / exposure + _WEEKDAY_PRIOR
    seasonality = weekday_counts / weekday_counts.mean()
    levels = counts.sum(axis=1) / (is_observed @ seasonality)
    recent_levels = levels[-LEVEL_WEEKS:]
    days_ahead = np.arange(horizon_days)
    trend = recent_levels.mean() + _daily_slope(levels, weights) * (
        days_ahead + (7 * len(recent_levels) + 1) / 2
    )
    return np.maximum(trend, 0) * seasonality[days_ahead % 7]


def _daily_slope(levels: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted median slope between active weeks half the history apart.

    The median makes the trend robust to spikes from recruiting campaigns.
    """
    active_weeks = np.flatnonzero(levels)
    if (lag := len(active_weeks) // 2) < LEVEL_WEEKS:
        return 0.0
    start_weeks = active_weeks[:-lag]
    end_weeks = active_weeks[lag:]
    slopes = (levels[end_weeks] - levels[start_weeks]) / (7 * (end_weeks - start_weeks))
    return np.quantile(slopes, 0.5, weights=weights[end_weeks], method="inverted_cdf")
