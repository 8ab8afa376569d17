"""Pure-Python reference implementations of the Spark jobs' parsing and loading rules."""

import hashlib
import json
import re
from datetime import UTC, datetime

from hireledger.domain import MILESTONES, STATUSES

INVALID = object()


def parse_payload(payload: str | None) -> object:
    try:
        return json.loads(payload)
    except (TypeError, ValueError):
        return INVALID


def compute_seal(value: object) -> str | None:
    if value is INVALID:
        return None
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()


def get_json_field(payload: str | None, field_name: str, expected_type: type) -> object:
    offer = parse_payload(payload)
    value = offer.get(field_name) if isinstance(offer, dict) else None
    if type(value) is not expected_type or (
        expected_type is int and not -(2**63) <= value < 2**63
    ):
        return None
    return value


def checks(events: list[dict]) -> list[dict]:
    """Return each signed, hashed offer with the result of its hash check."""
    checked_rows = []
    for row in events:
        if row["offer_signed_time"] is not None and row["offer_hash"] is not None:
            digest = compute_seal(parse_payload(row["offer_payload"]))
            result = "PASS" if digest == row["offer_hash"] else "FAIL"
            checked_rows.append(
                row
                | {
                    "expected_hash": row["offer_hash"],
                    "actual_hash": digest,
                    "result": result,
                }
            )
    return checked_rows


def parse_timestamp(text: str | None) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d[T ](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-](?P<offset>\d\d:[0-5]\d))?"
    match = re.fullmatch(pattern, text or "", re.ASCII)
    if not match or (match["offset"] or "") > "18:00":
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def parse_csv_fields(line: str) -> list[str] | None:
    """Return the unquoted fields of a CSV record, or None if it is malformed."""
    raw_fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            raw_fields.append("")
        else:
            raw_fields[-1] += character
    fields = []
    for field in raw_fields:
        is_quoted = len(field) > 1 and field[0] == field[-1] == '"'
        if '"' in (field[1:-1].replace('""', "") if is_quoted else field):
            return None
        fields.append(field[1:-1].replace('""', '"') if is_quoted else field)
    return fields


def get_first_registrations(intake: list[dict]) -> dict[str, dict]:
    complete_rows = (row for row in intake if None not in row.values())
    return {
        row["candidate_id"]: row
        for row in sorted(complete_rows, key=lambda row: -row["row_no"])
    }


def is_invalid_row(row: dict, known_ids: set[str]) -> bool:
    has_valid_status = row["verification_status"] in (None, *STATUSES)
    return (
        row["job_id"] is None
        or row["candidate_id"] not in known_ids
        or not has_valid_status
    )


def get_expected_loaded_events(intake: list[dict], known_ids: set[str]) -> list[dict]:
    """Return the rows of fully valid batches in arrival order, normalized to their stored form."""
    rejected_batch_ids = {
        row["batch_id"] for row in intake if is_invalid_row(row, known_ids)
    }
    return [
        row
        | {name: parse_timestamp(row[name]) for name in MILESTONES}
        | {"tamper_detected": row["tamper_detected"] or 0}
        for row in sorted(intake, key=lambda row: row["row_no"])
        if row["batch_id"] not in rejected_batch_ids
    ]


def replace_empty_with_null(rows: list[dict]) -> list[dict]:
    return [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]


def columns(rows, *column_names: str) -> list[dict]:
    return [{name: row[name] for name in column_names} for row in rows]
