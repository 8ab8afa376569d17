"""Cluster hires by how their time-to-hire is split across stages."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from hireledger.domain import STAGES
from hireledger.functions.durations import elapsed_micros
from hireledger.operators.applications import IS_IN_ORDER, with_tth_micros

SHARE_COLUMNS = [f"{stage.name}_share" for stage in STAGES]


def stage_profiles(events: DataFrame) -> DataFrame:
    """Each stage's share of the time-to-hire, for hires with all milestones in order."""
    valid_hires = events.filter(
        f"{IS_IN_ORDER} AND offer_signed_time > application_time"
    )
    return with_tth_micros(valid_hires).select(
        "event_id",
        *[
            (elapsed_micros(stage.start, stage.end) / col("tth")).alias(column)
            for stage, column in zip(STAGES, SHARE_COLUMNS)
        ],
    )


def stage_profile_clusters(
    events: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each stage profile the `cluster_id` of its nearest k-means centroid."""
    profiles = stage_profiles(events)
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    features_df = VectorAssembler(
        inputCols=SHARE_COLUMNS, outputCol="features"
    ).transform(profiles)
    # The default solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(k=num_clusters, seed=seed, maxIter=40, tol=1e-3, solver="row").fit(
        features_df
    )
    distances_sql = ", ".join(
        " + ".join(
            f"pow({column} - DOUBLE('{value}'), 2)"
            for column, value in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in model.clusterCenters()
    )
    return profiles.selectExpr("*", f"array({distances_sql}) AS distances").selectExpr(
        *profiles.columns,
        "INT(array_position(distances, array_min(distances))) - 1 AS cluster_id",
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the size and mean profile of each cluster."""
    return clustered.groupBy("cluster_id").agg(
        expr("count(*) AS hires"),
        *[expr(f"avg({column}) AS {column}") for column in SHARE_COLUMNS],
    )
