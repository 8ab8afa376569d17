"""Streaming results match batch results across out-of-order input, micro-batches and recovery."""

import random
import time
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from hireledger.plans.compaction import superseded_folders
from hireledger.queries import AS_OF, plain_sql, streams
from hireledger.streaming import applications, ingest, offers, verification

MONDAY = datetime(2025, 1, 6)


def make_message(message_id, milestone, offset_hours, candidate_id="ann"):
    event_time = MONDAY + timedelta(hours=offset_hours)
    keys = {"message_id": message_id, "candidate_id": candidate_id, "job_id": "JOB-1"}
    return keys | {
        "milestone": milestone,
        "event_time": event_time,
        "received_at": event_time,
    }


# Maps each stream to its source table, start function and the last table a micro-batch commits to.
STREAMS = {
    "stream_ingest_feed": (
        "milestone_feed",
        ingest.start_feed_ingest,
        ingest.QUARANTINED_MESSAGES,
    ),
    "stream_milestone_windows": (
        "milestone_feed",
        ingest.start_milestone_windows,
        ingest.MILESTONE_WINDOWS,
    ),
    "stream_application_state": (
        "milestone_feed",
        applications.start_application_state,
        applications.LIVE_APPLICATIONS,
    ),
    "stream_sla_timeouts": (
        "milestone_feed",
        partial(applications.start_sla_timeouts, as_of=AS_OF),
        applications.SLA_WATCHLIST,
    ),
    "stream_offer_signings": (
        "milestone_feed",
        partial(offers.start_offer_signings, as_of=AS_OF),
        offers.OFFER_OUTCOMES,
    ),
    "stream_department_kpis": (
        "hiring_events",
        applications.start_department_kpis,
        applications.DEPARTMENT_KPIS,
    ),
    "stream_latest_verification": (
        "verification_log",
        verification.start_latest_verifications,
        verification.LATEST_VERIFICATIONS,
    ),
    "stream_verification_runs": (
        "verification_log",
        verification.start_verification_runs,
        verification.VERIFICATION_RUNS,
    ),
}
RESULTS = {
    "stream_ingest_feed": ingest.ingested_messages,
    "stream_sla_timeouts": lambda store: store.table(applications.SLA_ALERTS).read(),
    "stream_department_kpis": applications.department_kpis,
}


def test_stream_rejects_missing_table_and_store_as_source(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.stream_verify_offers(spark, str(tmp_path / "mistyped"))
    with pytest.raises(ValueError, match="is a store"):
        streams.stream_verify_offers(spark, store.location)
