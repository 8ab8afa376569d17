"""Prediction task definitions for offer signing, hire duration and tampering."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import expr

from hireledger.domain import SLA_HOURS, STAGES
from hireledger.functions.durations import elapsed_hours
from hireledger.operators.applications import IS_FLAGGED, IS_SIGNED


@dataclass(frozen=True, kw_only=True)
class PredictionTask:
    """A model's label and features, defined as SQL expressions over an application row."""

    # Filters for the training and scoring rows, each with a `{cutoff}` timestamp placeholder.
    past: str
    future: str
    label: str
    # Log-scale numeric features and boolean features.
    measures: Mapping[str, str]
    flags: Mapping[str, str] = field(default_factory=dict)
    # Default prediction when there is no training data. None for binary classification.
    usual_label: float | None = None
    # `answer` builds the output columns from `score` and the `shown` passthrough columns.
    shown: tuple[str, ...]
    answer: Callable[[], list[Column]]


def _hours_sql(start: str, end: str) -> str:
    return f"CAST({end} - {start} AS BIGINT) / 3600"


def _log_hours_sql(start: str, end: str) -> str:
    """Build SQL for log1p of elapsed hours. Non-positive durations are uninformative and yield null."""
    return f"if({end} > {start}, log1p({_hours_sql(start, end)}), NULL)"


def _wait_features(num_stages: int) -> dict[str, str]:
    return {
        f"{stage.name}_wait": _log_hours_sql(stage.start, stage.end)
        for stage in STAGES[:num_stages]
    }


_SALARY_FEATURE = {"salary": "ln(salary_inr)"}
_HOURS_TO_SHORTLIST = _hours_sql("application_time", "shortlist_time")

OFFER_SIGNING = PredictionTask(
    past="offer_generated_time < {cutoff}",
    future="offer_generated_time >= {cutoff}",
    label=IS_SIGNED,
    measures=_wait_features(3) | _SALARY_FEATURE,
    shown=("offer_signed_time",),
    answer=lambda: [expr("score AS sign_probability"), expr(f"{IS_SIGNED} AS signed")],
)

# Predicted at shortlisting, so the label covers only the remaining hours (zero if already signed).
HIRE_DURATION = PredictionTask(
    past=(
        "application_time < {cutoff} AND shortlist_time IS NOT NULL"
        " AND offer_signed_time < {cutoff}"
    ),
    future="application_time >= {cutoff} AND shortlist_time IS NOT NULL",
    label=f"log1p(greatest({_hours_sql('shortlist_time', 'offer_signed_time')}, 0))",
    measures=_wait_features(1),
    usual_label=math.log1p(SLA_HOURS),
    shown=("application_time", "shortlist_time", "offer_signed_time"),
    answer=lambda: [
        expr(f"greatest({_HOURS_TO_SHORTLIST} + expm1(score), 0) AS predicted_hours"),
        elapsed_hours("application_time", "offer_signed_time").alias("actual_hours"),
    ],
)

# Trained on hashed offers, where tampering is detectable, but also scores unhashed offers.
TAMPERING = PredictionTask(
    past="offer_signed_time < {cutoff} AND offer_hash IS NOT NULL",
    future="offer_signed_time >= {cutoff}",
    label=f"nvl({IS_FLAGGED}, false)",
    measures=_wait_features(4) | _SALARY_FEATURE,
    flags={
        "signed_at_night": "hour(offer_signed_time) < 6",
        "no_salary": "salary_inr IS NULL",
        "even_salary": "salary_inr % 1000 = 0",
    },
    shown=("offer_hash", "tamper_detected"),
    answer=lambda: [
        expr("score AS risk"),
        expr("offer_hash IS NOT NULL AS hashed"),
        expr(f"nvl({IS_FLAGGED}, false) AS flagged"),
    ],
)
