"""Job that runs all data quality checks."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hireledger.operators import integrity, quality
from hireledger.operators.tallies import COUNTED_COLUMNS, counts
from hireledger.plans.parallel import run_in_parallel
from hireledger.plans.verification import log_checks
from hireledger.sources.literals import create_literal_df
from hireledger.sources.markers import Receipt
from hireledger.sources.observing import write_with_metrics
from hireledger.sources.store import Store

# Aggregate expressions that count the findings in each check's detailed results.
_FINDINGS = {
    "nulls": "sum(if(check_label = 'null_verification_status', 0, null_count))",
    "duplicates": "count(*)",
    "timestamp_ordering": "count(*)",
    "freshness": "count_if(status = 'STALE')",
    "tamper_summary": "nvl(sum(if(verification_status = 'tampered', status_count, 0)), 0)",
    "hash_verification": "count_if(result = 'FAIL')",
}


def quality_report(
    store: Store, as_of: datetime, receipt: Receipt | None = None
) -> DataFrame:
    """Run the six checks, log the hash verifications, and return one summary row per check.

    Detailed results overwrite the store's `quality/<check name>` tables. Findings are counted
    during each write, so the summary does not reread the results. The null and freshness checks
    need no extra scan either: they use metrics observed on the input to the stage-order check.
    Findings never fail the job.
    """
    spark = store.spark
    events = store.events.read()
    findings = {}

    def write_result(check: str, detail: DataFrame) -> DataFrame:
        table = store.table(f"quality/{check}")
        written, metrics = write_with_metrics(
            detail, table.replace, findings=_FINDINGS[check]
        )
        findings[check] = metrics["findings"]
        return written

    def check_order_nulls_and_freshness() -> None:
        _, metrics = write_with_metrics(
            events.select(
                "event_id", "candidate_id", *COUNTED_COLUMNS, "tamper_detected"
            ),
            lambda df: write_result(
                "timestamp_ordering", quality.stage_order_violations(df)
            ),
            # Cast to string because the timestamp may be outside Python's datetime range.
            **counts() | {"latest": "STRING(max(application_time))"},
        )
        latest = lit(metrics.pop("latest")).cast("timestamp_ntz")
        aggregates = create_literal_df(
            spark, [metrics.values()], ", ".join(f"{name} LONG" for name in metrics)
        )
        details = {
            "nulls": quality.null_profile_from_aggregates(aggregates),
            "freshness": quality.freshness_from_aggregates(
                aggregates.select(latest.alias("latest")), as_of
            ),
        }
        run_in_parallel(
            spark,
            {check: partial(write_result, check, df) for check, df in details.items()},
        )

    def verify_hashes() -> None:
        checks = write_result("hash_verification", integrity.verify_offers(events))
        log_checks(store, checks, as_of, receipt)

    tasks = {
        "hashes": verify_hashes,
        "order": check_order_nulls_and_freshness,
        "duplicates": lambda: write_result(
            "duplicates", quality.duplicate_candidates(events)
        ),
        "statuses": lambda: write_result(
            "tamper_summary", quality.status_share(events)
        ),
    }
    run_in_parallel(spark, tasks)
    summary = [
        (check, findings[check], _get_check_status(check, findings[check]))
        for check in _FINDINGS
    ]
    return create_literal_df(
        spark, summary, "check_name STRING, findings LONG, status STRING"
    )


def _get_check_status(check: str, findings: int) -> str:
    if check == "freshness":
        return "STALE" if findings else "FRESH"
    return "WARNING" if findings else "OK"
