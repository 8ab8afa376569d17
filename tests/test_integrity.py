"""Test offer hashing, verification and payload analysis against Python's json and hashlib."""

import json
from collections import Counter, defaultdict

import numpy as np

from hireledger.queries import AS_OF, integrity, streams
from tests.by_hand import (
    INVALID,
    checks,
    columns,
    get_json_field,
    parse_payload,
    parse_timestamp,
    compute_seal,
)
from tests.comparing import assert_same_rows, records, read_parquet_records

CHECK_COLUMNS = (
    "event_id",
    "candidate_id",
    "job_id",
    "expected_hash",
    "actual_hash",
    "result",
)


def read_events(data_dir):
    return read_parquet_records(data_dir, "hiring_events")


def read_candidates_by_id(data_dir):
    return {
        row["candidate_id"]: row for row in read_parquet_records(data_dir, "candidates")
    }


def test_seal_offers(spark, data_dir):
    candidates = read_candidates_by_id(data_dir)
    expected = []
    for draft in read_parquet_records(data_dir, "offer_drafts"):
        required_values = (
            draft["job_id"],
            draft["salary_inr"],
            draft["offer_generated_time"],
        )
        if draft["candidate_id"] not in candidates or None in required_values:
            continue
        terms = {
            "candidate_id": draft["candidate_id"],
            "job_id": draft["job_id"],
            "job_title": candidates[draft["candidate_id"]]["job_title"],
            "salary_inr": draft["salary_inr"],
            "offer_date": draft["offer_generated_time"].isoformat(),
            "issuer": "EXAMPLE-HR",
        }
        is_signed = draft["offer_signed_time"] is not None
        expected.append(
            columns([draft], "draft_id", "candidate_id", "job_id")[0]
            | {
                "offer_payload": json.dumps(terms),
                "offer_hash": compute_seal(terms) if is_signed else None,
                "verification_status": "verified" if is_signed else "not_signed",
            }
        )
    assert_same_rows(integrity.seal_offers(spark, data_dir), expected)


def test_verify_offers_and_derived_queries(spark, data_dir):
    checked_rows = checks(read_events(data_dir))
    failed_rows = [
        row
        | {
            name: row[name][:16] + "…"
            for name in CHECK_COLUMNS[3:5]
            if row[name] is not None
        }
        for row in checked_rows
        if row["result"] == "FAIL"
    ]
    counts = {
        "checked": len(checked_rows),
        "passed": len(checked_rows) - len(failed_rows),
        "failed": len(failed_rows),
    }
    assert_same_rows(
        integrity.verify_offers(spark, data_dir), columns(checked_rows, *CHECK_COLUMNS)
    )
    assert_same_rows(
        integrity.failed_verifications(spark, data_dir),
        columns(failed_rows, *CHECK_COLUMNS[:5]),
    )
    assert_same_rows(integrity.verification_tally(spark, data_dir), [counts])


def test_verification_run(spark, data_dir):
    notes = {
        "PASS": "Hash match",
        "FAIL": "TAMPER DETECTED — payload mutated post-sign",
    }
    expected = [
        row | {"verified_at": AS_OF, "notes": notes[row["result"]]}
        for row in checks(read_events(data_dir))
    ]
    new_entries = records(integrity.verification_run(spark, data_dir))
    compared_columns = (*CHECK_COLUMNS[1:], "verified_at", "notes")
    assert_same_rows(
        columns(new_entries, *compared_columns), columns(expected, *compared_columns)
    )
    existing_entries = read_parquet_records(data_dir, "verification_log")
    max_log_id = max((row["log_id"] for row in existing_entries), default=0)
    assert len(
        {row["log_id"] for row in new_entries if row["log_id"] > max_log_id}
    ) == len(new_entries)


def get_expected_due_checks(data_dir):
    checked_keys = {
        (row["candidate_id"], row["job_id"], row["expected_hash"])
        for row in read_parquet_records(data_dir, "verification_log")
        if row["result"] is not None
    }
    return [
        row
        for row in columns(checks(read_events(data_dir)), *CHECK_COLUMNS)
        if (row["candidate_id"], row["job_id"], row["expected_hash"])
        not in checked_keys
    ]


def test_incremental_verification(spark, data_dir):
    assert_same_rows(
        integrity.incremental_verification(spark, data_dir),
        get_expected_due_checks(data_dir),
    )


def test_stream_verify_offers(spark, data_dir):
    expected = [
        row | {"newly_found": row["result"] == "FAIL" and row["tamper_detected"] != 1}
        for row in checks(read_events(data_dir))
    ]
    assert_same_rows(
        streams.stream_verify_offers(spark, data_dir),
        columns(expected, *CHECK_COLUMNS, "newly_found"),
    )


def test_verify_selected_offers(spark, data_dir):
    candidates = read_candidates_by_id(data_dir)
    requested_ids = {
        row["candidate_id"]
        for row in read_parquet_records(data_dir, "verification_requests")
    }
    expected = [
        {
            "event_id": row["event_id"],
            "candidate_id": row["candidate_id"],
            "name": candidates[row["candidate_id"]]["name"],
            "job_title": get_json_field(row["offer_payload"], "job_title", str),
            "salary_inr": get_json_field(row["offer_payload"], "salary_inr", int),
            "offer_date": get_json_field(row["offer_payload"], "offer_date", str),
            "stored_hash": row["offer_hash"],
            "recomputed_hash": row["actual_hash"],
            "hash_match": row["result"] == "PASS",
        }
        for row in checks(read_events(data_dir))
        if row["candidate_id"] in requested_ids & candidates.keys()
    ]
    assert_same_rows(integrity.verify_selected_offers(spark, data_dir), expected)


def test_reconcile_status(spark, data_dir):
    events = read_events(data_dir)
    results = {row["event_id"]: row["result"] for row in checks(events)}
    updates_by_result = {
        "PASS": {"verification_status": "verified"},
        "FAIL": {"verification_status": "tampered", "tamper_detected": 1},
        None: {},
    }
    expected = []
    for before in columns(events, "event_id", "verification_status", "tamper_detected"):
        after = before | updates_by_result[results.get(before["event_id"])]
        expected.append(after | {"changed": after != before})
    assert_same_rows(integrity.reconcile_status(spark, data_dir), expected)


def test_status_label_audit(spark, data_dir):
    def classify_offer(row):
        actual_hash = compute_seal(parse_payload(row["offer_payload"]))
        if row["offer_signed_time"] is None:
            return "unsigned"
        if row["offer_hash"] is None:
            return "unhashed"
        return {None: "unreadable", row["offer_hash"]: "intact"}.get(
            actual_hash, "altered"
        )

    counts = Counter(
        (row["verification_status"], row["tamper_detected"], classify_offer(row))
        for row in read_events(data_dir)
    )
    column_names = ("verification_status", "tamper_detected", "outcome", "row_count")
    expected = [
        dict(zip(column_names, (*group_key, count)))
        for group_key, count in counts.items()
    ]
    assert_same_rows(integrity.status_label_audit(spark, data_dir), expected)


def test_payload_row_mismatches(spark, data_dir):
    candidates = read_candidates_by_id(data_dir)
    expected = []
    for row in read_events(data_dir):
        if not isinstance(parse_payload(row["offer_payload"]), dict):
            continue
        reference_values = {
            "candidate_id": row["candidate_id"],
            "job_id": row["job_id"],
            "job_title": candidates.get(row["candidate_id"], {}).get("job_title"),
            "offer_date": row["offer_generated_time"],
        }
        for name, value in reference_values.items():
            payload_value = get_json_field(row["offer_payload"], name, str)
            if value not in (
                None,
                (
                    parse_timestamp(payload_value)
                    if name == "offer_date"
                    else payload_value
                ),
            ):
                expected.append(
                    {
                        "event_id": row["event_id"],
                        "member_name": name,
                        "payload_value": payload_value,
                    }
                )
    assert_same_rows(integrity.payload_row_mismatches(spark, data_dir), expected)


def test_payload_key_profile(spark, data_dir):
    scalar_types = {
        str: "string",
        int: "integer",
        float: "float",
        bool: "boolean",
        type(None): "null",
    }

    def walk(path, value):
        if isinstance(value, dict):
            return {(path, "object")}.union(
                *(walk(f"{path}.{k}", v) for k, v in value.items())
            )
        if isinstance(value, list):
            return {(path, "array")}.union(*(walk(f"{path}[]", item) for item in value))
        return {(path, "invalid" if value is INVALID else scalar_types[type(value)])}

    event_ids_by_path_type = defaultdict(list)
    for row in read_events(data_dir):
        if row["offer_payload"] is not None:
            for path_type in walk("$", parse_payload(row["offer_payload"])):
                event_ids_by_path_type[path_type].append(row["event_id"])
    expected = [
        {
            "json_path": path,
            "value_type": value_type,
            "payloads": len(ids),
            "first_event_id": min(ids),
        }
        for (path, value_type), ids in event_ids_by_path_type.items()
    ]
    assert_same_rows(integrity.payload_key_profile(spark, data_dir), expected)


def test_recover_sealed_salary(spark, data_dir):
    expected = []
    for row in checks(read_events(data_dir)):
        salary = get_json_field(row["offer_payload"], "salary_inr", int)
        if row["result"] == "PASS" or salary is None or salary < 0:
            continue
        increase_by_hash = {
            compute_seal(
                parse_payload(row["offer_payload"]) | {"salary_inr": salary - increase}
            ): increase
            for increase in range(50_000, 200_001, 1_000)
        }
        increase = increase_by_hash.get(row["offer_hash"])
        expected.append(
            {
                "event_id": row["event_id"],
                "candidate_id": row["candidate_id"],
                "current_salary": salary,
                "sealed_salary": increase and salary - increase,
                "raised_by": increase,
            }
        )
    assert_same_rows(integrity.recover_sealed_salary(spark, data_dir), expected)


def test_salary_outliers(spark, data_dir):
    candidates = read_candidates_by_id(data_dir)
    salaries_by_title = defaultdict(dict)
    expected = []
    for row in read_events(data_dir):
        salary = get_json_field(row["offer_payload"], "salary_inr", int)
        if salary is not None and row["candidate_id"] in candidates:
            salaries_by_title[candidates[row["candidate_id"]]["job_title"]][
                row["event_id"]
            ] = salary
    for title, salaries in salaries_by_title.items():
        q1, q3 = np.quantile(
            np.array(list(salaries.values()), float), [0.25, 0.75]
        ).tolist()
        expected += [
            {
                "event_id": event_id,
                "job_title": title,
                "salary_inr": salary,
                "q1": q1,
                "q3": q3,
            }
            | {"side": "low" if salary < q1 else "high"}
            for event_id, salary in salaries.items()
            if not q1 - 1.5 * (q3 - q1) <= float(salary) <= q3 + 1.5 * (q3 - q1)
        ]
    assert_same_rows(integrity.salary_outliers(spark, data_dir), expected)
