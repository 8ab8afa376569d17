"""Detect hires whose stage durations are multivariate outliers within their department."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, log1p

from hireledger.domain import STAGES
from hireledger.functions.durations import elapsed_hours
from hireledger.operators.applications import IS_IN_ORDER, with_candidate
from hireledger.scaling.groups import join_summary
from hireledger.sources.scratch import materialize

# The 99.9th percentile of chi-squared with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47

# Departments with fewer hires or a smaller covariance determinant are not scored.
MIN_PROFILES = 30
MIN_DETERMINANT = 1e-12

_AXES = range(len(STAGES))
_LOWER_TRIANGLE = [(i, j) for i in _AXES for j in range(i + 1)]


def score_hire_anomalies(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Score each hire's log stage hours by squared Mahalanobis distance within its department."""
    feature_cols = [
        log1p(elapsed_hours(s.start, s.end)).alias(f"x{i}")
        for i, s in enumerate(STAGES)
    ]
    profiles = materialize(
        with_candidate(events.filter(IS_IN_ORDER), candidates, "department").select(
            "event_id", "department", *feature_cols
        )
    )
    # Forward substitution with the Cholesky factor turns a profile into independent z-scores.
    z_scores = [
        f"(x{i} - mean{i}{''.join(f' - l{i}{k} * z{k}' for k in range(i))}) / l{i}{i} AS z{i}"
        for i in _AXES
    ]
    return (
        join_summary(profiles, _fit_department_models(profiles), ["department"], "left")
        .selectExpr("event_id", "department", *z_scores)
        .selectExpr(
            "event_id",
            "department",
            f"{' + '.join(f'z{i} * z{i}' for i in _AXES)} AS score",
            f"nvl(score > {ANOMALY_THRESHOLD}D, false) AS unusual",
        )
    )


def _fit_department_models(profiles: DataFrame) -> DataFrame:
    """Compute the mean and the covariance's Cholesky factor `l` for each eligible department."""

    def build_cholesky_expr(i: int, j: int) -> str:
        residual = f"c{i}{j}" + "".join(f" - l{i}{k} * l{j}{k}" for k in range(j))
        return (
            f"sqrt(greatest({residual}, 0))"
            if i == j
            else f"try_divide({residual}, l{j}{j})"
        )

    determinant = " * ".join(f"l{i}{i} * l{i}{i}" for i in _AXES)
    return (
        profiles.groupBy("department")
        .agg(
            expr("count(*) AS n"),
            *[expr(f"avg(x{i}) AS mean{i}") for i in _AXES],
            *[expr(f"covar_pop(x{i}, x{j}) AS c{i}{j}") for i, j in _LOWER_TRIANGLE],
        )
        .selectExpr(
            "*",
            *[f"{build_cholesky_expr(i, j)} AS l{i}{j}" for i, j in _LOWER_TRIANGLE],
        )
        .filter(f"n >= {MIN_PROFILES} AND {determinant} >= {MIN_DETERMINANT}")
    )
