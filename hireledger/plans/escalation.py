"""Escalate tampered offers: freeze them, preserve evidence and notify legal."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hireledger.domain import APPLICATION_KEY
from hireledger.functions.times import time_literal
from hireledger.operators.integrity import suspect_offers
from hireledger.scaling.groups import join_summary
from hireledger.sources.exports import publish_csv
from hireledger.sources.scratch import materialize
from hireledger.sources.store import Store

FROZEN_OFFERS_TABLE = "frozen_offers"
EVIDENCE_TABLE = "frozen_offer_evidence"


def escalate_tampered_offers(
    store: Store, notice_dir: str, as_of: datetime
) -> DataFrame:
    """Open a case for each offer that fails verification or is flagged, and return all cases.

    Cases in `frozen_offers` are immutable and preserve the payload as it was found. The audit
    trail is copied to `frozen_offer_evidence` first, so a case never exists without its evidence.
    Cases for the same application share that copy, keyed by `candidate_id` and `job_id`. The full
    case table is published as a CSV notice to `<notice_dir>/frozen_offers`.
    """
    events, candidates, log = store.read(
        "hiring_events", "candidates", "verification_log"
    )
    cases_table = store.table(FROZEN_OFFERS_TABLE)
    suspects = suspect_offers(events)
    if cases_table.exists():
        suspects = suspects.join(cases_table.read(), "event_id", "left_anti")
    suspects = materialize(suspects)

    application_keys = suspects.select(*APPLICATION_KEY).distinct()
    evidence = materialize(
        join_summary(log, application_keys, APPLICATION_KEY).select(log.columns)
    )
    store.add_missing(EVIDENCE_TABLE, evidence)

    evidence_stats = evidence.groupBy(*APPLICATION_KEY).agg(
        expr("count(*) AS trail_rows"),
        expr("max(if(result = 'PASS', verified_at, NULL)) AS last_pass_at"),
    )
    candidate_details = candidates.select("candidate_id", "name", "department")
    enriched = suspects.join(candidate_details, "candidate_id", "left")
    cases = join_summary(enriched, evidence_stats, APPLICATION_KEY, "left").selectExpr(
        "event_id",
        *APPLICATION_KEY,
        "name",
        "department",
        "reason",
        "offer_hash",
        "actual_hash",
        "offer_payload",
        "nvl(trail_rows, 0) AS trail_rows",
        "last_pass_at",
        f"{time_literal(as_of)} AS frozen_at",
    )
    cases_table.append(cases)
    publish_csv(cases_table.read(), f"{notice_dir}/{FROZEN_OFFERS_TABLE}")
    return cases_table.read()
