"""Model training and scoring queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hireledger.models import (
    anomalies,
    baselines,
    effects,
    forecast,
    predictors,
    questions,
)
from hireledger.plans import metrics
from hireledger.sources.inputs import read_events, read_events_and_candidates
from hireledger.sources.scratch import scratch_folder
from hireledger.sources.store import Store

# By default, the end of the reporting period is held out for model evaluation.
TRAINING_CUTOFF = datetime(2025, 2, 1)
FORECAST_START = date(2025, 3, 4)


def clipped_tth_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's normal time-to-hire, with all outliers removed."""
    return baselines.clipped_tth_baseline(*read_events_and_candidates(spark, data_dir))


def bootstrap_tth_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 95 percent confidence interval around each department's median time-to-hire."""
    return baselines.bootstrap_tth_interval(
        *read_events_and_candidates(spark, data_dir)
    )


def job_and_week_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate job and week effects on time-to-hire, each controlling for the other."""
    return effects.job_and_week_effects(read_events(spark, data_dir))


def unusual_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each hire's stage durations are for its department."""
    return anomalies.score_hire_anomalies(*read_events_and_candidates(spark, data_dir))


def stage_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hires into four clusters by stage duration profile."""
    return metrics.cluster_stage_profiles(
        Store.copy_of(spark, data_dir, ["hiring_events"])
    )


def forecast_applications(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Forecast daily applications per department over a four-week horizon."""
    return forecast.forecast_applications(
        *read_events_and_candidates(spark, data_dir), first_day
    )


def predict_offer_signing(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the signing probability of each offer made since the cutoff."""
    return _train_and_score(spark, data_dir, questions.OFFER_SIGNING, cutoff)


def predict_time_to_hire(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict time-to-hire for applications since the cutoff, using data known at shortlisting."""
    return _train_and_score(spark, data_dir, questions.HIRE_DURATION, cutoff)


def tamper_risk_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Score the tampering risk of each offer signed since the cutoff, including unhashed offers."""
    return _train_and_score(spark, data_dir, questions.TAMPERING, cutoff)


def _train_and_score(
    spark: SparkSession, data_dir: str, task: questions.PredictionTask, cutoff: datetime
) -> DataFrame:
    tables = read_events_and_candidates(spark, data_dir)
    predictor = predictors.train(task, *tables, cutoff, scratch_folder(spark, "model"))
    return predictor.score(*tables, since=cutoff)
