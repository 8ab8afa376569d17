"""Separating slow jobs from slow weeks with a ridge regression of log time-to-hire.

Jobs grow with the data, weeks only with the calendar. Given the week effects, each job's effect
has a closed form, so the jobs are eliminated and never leave the executors. What remains is a
system with one unknown per week, solved by conjugate gradients at one aggregation per step.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, log, unix_date

from hireledger.functions.durations import elapsed_hours
from hireledger.functions.times import week_start
from hireledger.sources.literals import create_literal_df
from hireledger.sources.scratch import materialize

# Maximum error of any effect, in log hours; equivalent to 0.001% of its factor.
_TOLERANCE = 1e-5


def job_and_week_effects(events: DataFrame, penalty: float = 10.0) -> DataFrame:
    """The factor by which each job and each week of application stretches time-to-hire.

    `penalty` pulls every effect toward none, as that many average hires would.
    """
    if penalty <= 0:
        raise ValueError(
            "without a positive penalty, jobs and weeks cannot be told apart"
        )
    jobs = materialize(_aggregate_by_job(events, penalty))
    weeks, counts, totals, residual_y, residual_n, diagonal = _week_sums(
        jobs,
        "n",
        "y",
        # Residuals of y, the intercept and the week indicator after partialling out job effects.
        "y - n * (job_y / weight)",
        "n - n * (job_n / weight)",
        "n - n * (n / weight)",
    )
    weeks = weeks.astype(int).tolist()
    mean = totals.sum() / max(counts.sum(), 1)

    def add_week_effect_sum(week_effects: np.ndarray) -> DataFrame:
        """Add `load`, the sum of the week effects over each job's hires."""
        map_entries = ", ".join(
            f"{week}, DOUBLE('{effect}')" for week, effect in zip(weeks, week_effects)
        )
        term = f"cell.n * CAST(map({map_entries}) AS MAP<INT, DOUBLE>)[cell.week]"
        return jobs.selectExpr(
            "*", f"aggregate(cells, 0D, (sum, cell) -> sum + {term}) AS load"
        )

    def apply_reduced_matrix(week_effects: np.ndarray) -> np.ndarray:
        _, job_correction = _week_sums(
            add_week_effect_sum(week_effects), "n * (load / weight)"
        )
        return (counts + penalty) * week_effects - job_correction

    week_effects = _conjugate_gradients(
        apply_reduced_matrix,
        residual_y - mean * residual_n,
        diagonal + penalty,
        residual_n + penalty,
    )
    job_factors = add_week_effect_sum(week_effects).selectExpr(
        "'job' AS kind",
        "job_id AS label",
        "job_n AS hires",
        f"exp((job_y - job_n * DOUBLE('{mean}') - load) / weight) AS factor",
    )
    week_factors = create_literal_df(
        events.sparkSession,
        zip(weeks, counts.astype(int).tolist(), week_effects.tolist()),
        "week INT, hires BIGINT, effect DOUBLE",
    ).selectExpr("'week'", "STRING(date_from_unix_date(week))", "hires", "exp(effect)")
    return job_factors.union(week_factors)


def _aggregate_by_job(events: DataFrame, penalty: float) -> DataFrame:
    """Return one row per job, with weekly `cells` of hire count `n` and summed log hours `y`."""
    return (
        events.filter("offer_signed_time > application_time")
        .groupBy("job_id", unix_date(week_start("application_time")).alias("week"))
        .agg(
            expr("count(*) AS n"),
            F.sum(log(elapsed_hours("application_time", "offer_signed_time"))).alias(
                "y"
            ),
        )
        .groupBy("job_id")
        .agg(
            expr("sum(n) AS job_n"),
            expr("sum(y) AS job_y"),
            expr(f"sum(n) + {penalty}D AS weight"),
            expr("collect_list(struct(week, n, y)) AS cells"),
        )
    )


def _week_sums(jobs: DataFrame, *terms: str) -> np.ndarray:
    """Return the sorted weeks, followed by each term's sum over the cells of each week."""
    cells = jobs.selectExpr("*", "inline(cells)")
    sums = (
        cells.groupBy("week").agg(*[expr(f"sum({term})") for term in terms]).collect()
    )
    return np.array(sorted(sums)).reshape(-1, len(terms) + 1).T


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    row_sums: np.ndarray,
) -> np.ndarray:
    """Solve a symmetric system with negative off-diagonal entries and positive row sums.

    In such a system, the error in each unknown is bounded by the largest ratio of residual to row
    sum, so the stopping criterion guarantees the tolerance.
    """
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    while (np.abs(residual) > _TOLERANCE * row_sums).any():
        product = matvec(direction)
        rho_prev = residual @ (residual / diagonal)
        step = rho_prev / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual / diagonal
            + residual @ (residual / diagonal) / rho_prev * direction
        )
    return solution
