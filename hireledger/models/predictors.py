"""Train, persist and apply the models that score applications.

All models are regularised linear models. Numeric features are centred on the job title mean,
because typical salaries and wait times vary by role. Missing values are imputed with the mean
and unseen titles fall back to the global means, so any row can be scored.
"""

import json
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, struct

from hireledger.functions.irregular_payloads import SALARY_FIELD
from hireledger.functions.payloads import with_salary
from hireledger.functions.times import time_literal
from hireledger.models.questions import PredictionTask
from hireledger.operators.applications import with_candidate
from hireledger.sources.files import Location
from hireledger.sources.scratch import materialize

_CATEGORIES = ["department", "job_title"]

# Smoothing weight, in rows, that shrinks a department's or title's mean label toward its parent's.
_PRIOR_ROWS = 100

# Clip log-scale deviations here: larger values indicate data errors rather than a stronger signal.
_MAX_DEVIATION = 1.5


@dataclass(frozen=True)
class Predictor:
    """A fitted model with its normalisation statistics per department and job title."""

    question: PredictionTask
    norms: DataFrame
    intercept: float
    weights: list[float]

    def score(
        self, events: DataFrame, candidates: DataFrame, since: datetime
    ) -> DataFrame:
        """Return the task's prediction for each application from `since` onward."""
        task, weights = self.question, self.weights
        terms = " + ".join(
            f"DOUBLE('{w}') * features[{i}]" for i, w in enumerate(weights)
        )
        linear_sql = f"(DOUBLE('{self.intercept}') + {terms})"
        score_sql = linear_sql if task.usual_label else f"1 / (1 + exp(-{linear_sql}))"
        scoring_events = events.filter(task.future.format(cutoff=time_literal(since)))
        inputs = _select_inputs(
            task, scoring_events, candidates, "event_id", *task.shown
        )
        scored = _with_features(task, inputs, self.norms).withColumn(
            "score", expr(score_sql)
        )
        return scored.select("event_id", *task.answer())


def train(
    task: PredictionTask,
    events: DataFrame,
    candidates: DataFrame,
    cutoff: datetime,
    location: str,
) -> Predictor:
    """Fit a model on applications before `cutoff` and save it to `location`, which must be new."""
    spark = events.sparkSession
    training_events = events.filter(task.past.format(cutoff=time_literal(cutoff)))
    training_df = materialize(
        _select_inputs(task, training_events, candidates, f"DOUBLE({task.label}) label")
    )
    norms = _norms(task, training_df)
    norms.write.parquet(f"{location}/norms")
    norms = spark.read.schema(norms.schema).parquet(f"{location}/norms")

    intercept, weights = _fit(task, training_df, norms)
    model = {"inputs": _input_names(task), "intercept": intercept, "weights": weights}
    Location(spark, location).create_text("model.json", json.dumps(model))
    return Predictor(task, norms, intercept, weights)


def load(spark: SparkSession, task: PredictionTask, location: str) -> Predictor:
    """Load a model saved by `train` for the same prediction task."""
    model = json.loads(Location(spark, location).read_text("model.json"))
    if model["inputs"] != _input_names(task):
        raise ValueError(f"the model at {location} was trained for another question")
    norms = spark.read.parquet(f"{location}/norms")
    return Predictor(task, norms, model["intercept"], model["weights"])


def _fit(
    task: PredictionTask, training_df: DataFrame, norms: DataFrame
) -> tuple[float, list[float]]:
    """Fit the intercept and weights. Fewer than two distinct labels yield a constant model."""
    row_count, min_label, max_label = training_df.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    is_classification = task.usual_label is None
    if min_label == max_label:
        if is_classification:
            # Log-odds from Laplace's rule of succession.
            intercept = math.log(row_count + 1) * (1 if min_label else -1)
        else:
            intercept = min_label if row_count else task.usual_label
        return intercept, [0.0] * len(_input_names(task))
    features_df = _with_features(task, training_df, norms).select("label", "features")
    estimator = (
        LogisticRegression(regParam=0.005, tol=1e-4)
        if is_classification
        else LinearRegression(regParam=0.001)
    )
    model = estimator.fit(
        features_df.withColumn("features", array_to_vector(col("features")))
    )
    return model.intercept, model.coefficients.toArray().tolist()


def _input_names(task: PredictionTask) -> list[str]:
    return [*task.measures, *task.flags, "lift"]


def _select_inputs(
    task: PredictionTask, events: DataFrame, candidates: DataFrame, *extra_exprs: str
) -> DataFrame:
    feature_exprs = [
        f"{sql} AS {name}" for name, sql in (task.measures | task.flags).items()
    ]
    if any(SALARY_FIELD in sql for sql in feature_exprs):
        events = with_salary(events)
    projected = events.selectExpr("candidate_id", *feature_exprs, *extra_exprs)
    return with_candidate(projected, candidates, *_CATEGORIES).drop("candidate_id")


def _norms(task: PredictionTask, training_df: DataFrame) -> DataFrame:
    """Compute per-title feature means and `lift`, the smoothed mean label minus the global mean.

    The row with a null department holds the global means.
    """
    rollup_stats = materialize(
        training_df.rollup(*_CATEGORIES).agg(
            expr("count(*) AS n"),
            expr("avg(label) AS usual"),
            struct(*[avg(name).alias(name) for name in task.measures]).alias("norm"),
        )
    )
    global_mean = rollup_stats.filter("department IS NULL").select("usual").scalar()
    weight_sql = f"n / (n + {_PRIOR_ROWS})"
    department_priors = (
        rollup_stats.filter("job_title IS NULL")
        .withColumn("overall", global_mean)
        .selectExpr(
            "department",
            "overall",
            f"overall + (usual - overall) * {weight_sql} AS parent",
        )
    )
    return rollup_stats.join(department_priors, "department", "left").selectExpr(
        *_CATEGORIES,
        "norm",
        f"parent + (usual - parent) * {weight_sql} - overall AS lift",
    )


def _feature_expressions(task: PredictionTask) -> list[str]:
    deviations = (f"nvl({m} - nvl(norm.{m}, overall.{m}), 0)" for m in task.measures)
    return [
        *(
            f"least(greatest({value}, -{_MAX_DEVIATION}), {_MAX_DEVIATION})"
            for value in deviations
        ),
        *(f"DOUBLE({flag} IS TRUE)" for flag in task.flags),
        "nvl(lift, 0)",
    ]


def _with_features(task: PredictionTask, df: DataFrame, norms: DataFrame) -> DataFrame:
    return (
        df.join(norms, _CATEGORIES, "left")
        .withColumn(
            "overall", norms.filter("department IS NULL").select("norm").scalar()
        )
        .withColumn("features", expr(f"array({', '.join(_feature_expressions(task))})"))
    )
