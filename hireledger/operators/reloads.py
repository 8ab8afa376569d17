"""Preview how a full reload of the store from an intake would affect each application."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hireledger.domain import APPLICATION_KEY
from hireledger.operators import intake
from hireledger.operators.audit_log import SEAL_KEY
from hireledger.scaling.groups import join_summary
from hireledger.sources.scratch import materialize

_COUNT_COLUMNS = ("stored_rows", "loaded_rows", "rejected_rows", "failed_checks")


def reload_effects(
    events: DataFrame,
    log: DataFrame,
    staged_candidates: DataFrame,
    staged_events: DataFrame,
) -> DataFrame:
    """Return one row per application that is stored now or would be after the reload.

    `effect` is the first matching case:

    - new: not stored yet.
    - rejected: would be deleted, because it appears only in batches that fail validation.
    - lost: would be deleted, because it is missing from the intake.
    - unsealed: would be retained, but lose all its hashes.
    - resealed: would be retained with a hash, but lose an existing one.
    - kept: would be retained with all its hashes.

    `seals_lost` counts the distinct hashes that would be deleted. `failed_checks` counts failures
    in the audit log, which a reload truncates. Everything is aggregated, so an application can
    have any number of rows.
    """
    candidate_ids = (
        intake.complete_candidates(staged_candidates).select("candidate_id").distinct()
    )
    violations = intake.find_application_violations(
        staged_events, materialize(candidate_ids)
    )
    invalid_batches = violations.selectExpr("batch_id", "true AS faulty").distinct()
    source_dfs = [
        events.selectExpr(*SEAL_KEY, "1 AS stored_rows"),
        join_summary(staged_events, invalid_batches, ["batch_id"], "left").selectExpr(
            *SEAL_KEY,
            "INT(faulty IS NULL) AS loaded_rows",
            "INT(faulty) AS rejected_rows",
        ),
        log.filter("result = 'FAIL'").selectExpr(
            *APPLICATION_KEY, "1 AS failed_checks"
        ),
    ]
    sums = [expr(f"nvl(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS]
    effect_sql = (
        "CASE WHEN stored_rows = 0 THEN 'new'"
        " WHEN loaded_rows = 0 THEN if(rejected_rows > 0, 'rejected', 'lost')"
        " WHEN seals_lost > 0 THEN if(seals_after = 0, 'unsealed', 'resealed') ELSE 'kept' END"
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
        .groupBy(*SEAL_KEY)
        .agg(*sums)
        .groupBy(*APPLICATION_KEY)
        .agg(
            *sums,
            expr(
                "count(if(stored_rows > 0 AND loaded_rows = 0, offer_hash, NULL)) seals_lost"
            ),
            expr("count(if(loaded_rows > 0, offer_hash, NULL)) seals_after"),
        )
        .filter("stored_rows + loaded_rows > 0")
        .selectExpr(
            *APPLICATION_KEY, f"{effect_sql} AS effect", *_COUNT_COLUMNS, "seals_lost"
        )
    )


def reload_summary(effects: DataFrame) -> DataFrame:
    """Aggregate the output of `reload_effects` by effect."""
    sums = [expr(f"sum({name}) AS {name}") for name in (*_COUNT_COLUMNS, "seals_lost")]
    return effects.groupBy("effect").agg(expr("count(*) AS applications"), *sums)
