"""Explicit schemas for all tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hireledger.domain import MILESTONES

_TEXT = StringType()
_TIME = TimestampNTZType()
_LONG = LongType()
_REAL = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CANDIDATE_TYPES = dict.fromkeys(
    ("candidate_id", "name", "email", "job_id", "job_title", "department"), _TEXT
)
_APPLICATION_TYPES = {
    "candidate_id": _TEXT,
    "job_id": _TEXT,
    **dict.fromkeys(MILESTONES, _TIME),
    "offer_hash": _TEXT,
    "offer_payload": _TEXT,
    "verification_status": _TEXT,
    "tamper_detected": IntegerType(),
}

# Columns supplied by the source; the store adds IDs and insert timestamps.
CANDIDATE_FIELDS = tuple(_CANDIDATE_TYPES)
APPLICATION_FIELDS = tuple(_APPLICATION_TYPES)

CANDIDATE_DETAILS = ("name", "email", "job_title", "department")
OFFER_EXPORT_SCHEMA = _build_schema(
    **_APPLICATION_TYPES, **dict.fromkeys(CANDIDATE_DETAILS, _TEXT)
)

SCHEMAS = {
    "candidates": _build_schema(**_CANDIDATE_TYPES, created_at=_TIME),
    "hiring_events": _build_schema(
        event_id=_LONG, **_APPLICATION_TYPES, created_at=_TIME
    ),
    "verification_log": _build_schema(
        log_id=_LONG,
        candidate_id=_TEXT,
        job_id=_TEXT,
        verified_at=_TIME,
        expected_hash=_TEXT,
        actual_hash=_TEXT,
        result=_TEXT,
        notes=_TEXT,
    ),
    "metric_snapshots": _build_schema(
        snapshot_id=_LONG,
        snapshot_time=_TIME,
        avg_tth_hours=_REAL,
        median_tth_hours=_REAL,
        fastest_hrs=_REAL,
        slowest_hrs=_REAL,
        signed_pct=_REAL,
        verified_pct=_REAL,
        total_candidates=_LONG,
    ),
    "metric_dictionary": _build_schema(
        metric_name=_TEXT,
        definition=_TEXT,
        source_table=_TEXT,
        source_columns=_TEXT,
        formula=_TEXT,
        event_chain=_TEXT,
        decision=_TEXT,
        owner=_TEXT,
        unit=_TEXT,
        refresh=_TEXT,
    ),
    "candidate_intake": _build_schema(row_no=_LONG, **_CANDIDATE_TYPES),
    "event_intake": _build_schema(
        row_no=_LONG,
        batch_id=_LONG,
        **(_APPLICATION_TYPES | dict.fromkeys(MILESTONES, _TEXT))
    ),
    "offer_drafts": _build_schema(
        draft_id=_LONG,
        candidate_id=_TEXT,
        job_id=_TEXT,
        salary_inr=_LONG,
        offer_generated_time=_TIME,
        offer_signed_time=_TIME,
    ),
    "milestone_feed": _build_schema(
        message_id=_LONG,
        candidate_id=_TEXT,
        job_id=_TEXT,
        milestone=_TEXT,
        event_time=_TIME,
        received_at=_TIME,
    ),
    "offer_csv_lines": _build_schema(line_no=_LONG, file_name=_TEXT, line_text=_TEXT),
    "verification_requests": _build_schema(
        request_id=_LONG, candidate_id=_TEXT, requested_at=_TIME
    ),
}
