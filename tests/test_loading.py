"""Tests for store initialisation and loading, including interrupted and repeated runs."""

import shutil
from pathlib import Path

import pytest

from hireledger.domain import MILESTONES, STATUSES
from hireledger.plans import loading
from hireledger.queries import AS_OF
from hireledger.queries import loading as queries
from hireledger.sources.inputs import read_tables
from hireledger.sources.schemas import (
    APPLICATION_FIELDS,
    CANDIDATE_DETAILS,
    CANDIDATE_FIELDS,
    OFFER_EXPORT_SCHEMA,
)
from hireledger.sources.store import STORE_TABLES, Store
from tests import by_hand
from tests.comparing import assert_same_rows, records, read_parquet_records


@pytest.fixture
def intake(spark, awkward):
    return read_tables(spark, awkward, "candidate_intake", "event_intake")


def registrations(data_dir):
    return by_hand.get_first_registrations(
        read_parquet_records(data_dir, "candidate_intake")
    )


def get_known_ids(data_dir):
    stored_ids = {
        row["candidate_id"] for row in read_parquet_records(data_dir, "candidates")
    }
    return stored_ids | registrations(data_dir).keys()


def collect_sorted_by_event_id(df):
    return sorted(records(df), key=lambda row: row["event_id"])


def test_initialise_creates_only_missing_tables(spark, awkward, tmp_path):
    store = Store.copy_of(spark, awkward, ["candidates"], str(tmp_path)).initialise()
    versions = [store.table(name).current() for name in STORE_TABLES]
    assert [
        store.initialise().table(name).current() for name in STORE_TABLES
    ] == versions
    assert_same_rows(
        store.candidates.read(), read_parquet_records(awkward, "candidates")
    )
    for name in STORE_TABLES:
        reopened_df = Store(spark, str(tmp_path)).table(name).read()
        assert (
            reopened_df.dtypes == spark.read.parquet(f"{awkward}/{name}.parquet").dtypes
        )


def test_initialise_does_not_shadow_existing_parquet_table(spark, awkward, tmp_path):
    shutil.copy(f"{awkward}/candidates.parquet", tmp_path)
    store = Store(spark, str(tmp_path)).initialise()
    assert_same_rows(
        store.candidates.read(), read_parquet_records(awkward, "candidates")
    )


def test_init_store(spark, sample):
    expected = []
    for name in STORE_TABLES:
        source_df = spark.read.parquet(f"{sample}/{name}.parquet")
        expected.append(
            {
                "table_name": name,
                "column_names": ",".join(source_df.columns),
                "column_types": ",".join(dict(source_df.dtypes).values()),
                "row_count": (
                    source_df.count() if name in ("candidates", "hiring_events") else 0
                ),
            }
        )
    assert_same_rows(queries.init_store(spark, sample), expected)


def test_append_event_batches(spark, data_dir):
    expected = by_hand.get_expected_loaded_events(
        read_parquet_records(data_dir, "event_intake"), get_known_ids(data_dir)
    )
    appended = collect_sorted_by_event_id(queries.append_event_batches(spark, data_dir))
    assert by_hand.columns(appended, *APPLICATION_FIELDS) == by_hand.columns(
        expected, *APPLICATION_FIELDS
    )
    max_id = max(
        (row["event_id"] for row in read_parquet_records(data_dir, "hiring_events")),
        default=0,
    )
    assert len(
        {row["event_id"] for row in appended if row["event_id"] > max_id}
    ) == len(expected)
    assert all(row["created_at"] == AS_OF for row in appended)


def get_expected_reloaded_offers(data_dir):
    candidates = registrations(data_dir)
    events = by_hand.get_expected_loaded_events(
        read_parquet_records(data_dir, "event_intake"), set(candidates)
    )
    offers = (candidates[row["candidate_id"]] | row for row in events)
    return by_hand.columns(offers, *OFFER_EXPORT_SCHEMA.names)


def test_full_reload(spark, data_dir):
    loaded = collect_sorted_by_event_id(queries.full_reload(spark, data_dir))
    assert by_hand.columns(
        loaded, *OFFER_EXPORT_SCHEMA.names
    ) == get_expected_reloaded_offers(data_dir)
    assert len({row["event_id"] for row in loaded}) == len(loaded)


def test_full_reload_updates_all_four_tables_in_one_commit(store, intake, tmp_path):
    def count_commits():
        return len([*Path(store.location, "_commits").glob("*.json")])

    before = count_commits()
    versions = [store.table(name).current().number for name in STORE_TABLES]
    loading.full_reload(store, *intake, str(tmp_path), AS_OF)
    assert count_commits() == before + 1
    assert [store.table(name).current().number - 1 for name in STORE_TABLES] == versions
    assert store.log.highest_id() == 0


def get_expected_imported_lines(data_dir):
    for line in read_parquet_records(data_dir, "offer_csv_lines"):
        if not line["line_text"] or line["line_text"].startswith("candidate_id,"):
            continue
        fields = by_hand.parse_csv_fields(line["line_text"]) or []
        record = dict.fromkeys(OFFER_EXPORT_SCHEMA.names)
        if len(fields) != 15:
            outcome = "malformed"
        elif "" in fields[:2]:
            outcome = "missing_key"
        elif fields[10] not in ("", "0", "1"):
            outcome = "bad_flag"
        else:
            outcome = "ok"
            record = {name: field or None for name, field in zip(record, fields)}
            record |= {
                name: by_hand.parse_timestamp(record[name]) for name in MILESTONES
            }
            record["tamper_detected"] = int(fields[10]) if fields[10] else None
        yield {"line_no": line["line_no"], "outcome": outcome} | record


def test_import_offer_csv(spark, data_dir):
    assert_same_rows(
        queries.import_offer_csv(spark, data_dir), get_expected_imported_lines(data_dir)
    )


def test_invalid_lines_are_quarantined_verbatim(spark, store, awkward):
    (lines_df,) = read_tables(spark, awkward, "offer_csv_lines")
    quarantined_df = loading.import_offer_csv(store, lines_df)["quarantined_lines"]
    reasons = {row.reason for row in quarantined_df.collect()}
    assert reasons == {"malformed", "missing_key", "bad_flag"}
    assert quarantined_df.drop("reason").exceptAll(lines_df).isEmpty()


def test_overlapping_imports_keep_existing_rows_without_duplicates(
    spark, store, awkward, tmp_path
):
    (lines_df,) = read_tables(spark, awkward, "offer_csv_lines")
    full_import = loading.import_offer_csv(
        Store(spark, str(tmp_path / "other")), lines_df
    )
    loading.import_offer_csv(store, lines_df.filter("pmod(line_no, 3) != 0"))
    for name, df in loading.import_offer_csv(
        store, lines_df.filter("pmod(line_no, 3) != 1")
    ).items():
        assert_same_rows(df, records(full_import[name]))


def get_expected_consolidation(data_dir):
    """Return all candidates by ID, the inserted applications, and skip reasons by line number."""

    def get_dedup_key(row):
        return row["candidate_id"], row["job_id"], row["application_time"]

    lines = sorted(
        get_expected_imported_lines(data_dir), key=lambda line: line["line_no"]
    )
    candidates = {
        row["candidate_id"]: row for row in read_parquet_records(data_dir, "candidates")
    }
    for candidate in by_hand.columns(lines, *CANDIDATE_FIELDS):
        if None not in candidate.values():
            candidates.setdefault(
                candidate["candidate_id"], candidate | {"created_at": AS_OF}
            )
    stored_keys = set(
        map(get_dedup_key, read_parquet_records(data_dir, "hiring_events"))
    )
    inserted = []
    skipped = {}
    for line in lines:
        skip_conditions = {
            line["outcome"]: line["outcome"] != "ok",
            "unknown_candidate": line["candidate_id"] not in candidates,
            "unknown_status": line["verification_status"] not in (None, *STATUSES),
            "already_stored": get_dedup_key(line) in stored_keys,
        }
        if reason := next(filter(skip_conditions.get, skip_conditions), None):
            skipped[line["line_no"]] = reason
        else:
            defaults = {
                "tamper_detected": line["tamper_detected"] or 0,
                "created_at": AS_OF,
            }
            inserted.append(by_hand.columns([line], *APPLICATION_FIELDS)[0] | defaults)
    return candidates, inserted, skipped


def test_consolidate_offer_exports(spark, data_dir):
    candidates, inserted, _ = get_expected_consolidation(data_dir)
    unchecked = [{"actual_hash": None, "result": None}]
    expected = [
        row
        | by_hand.columns([candidates[row["candidate_id"]]], *CANDIDATE_DETAILS)[0]
        | by_hand.columns(by_hand.checks([row]) or unchecked, *unchecked[0])[0]
        for row in inserted
    ]
    actual = records(queries.consolidate_offer_exports(spark, data_dir))
    max_id = max(
        (row["event_id"] for row in read_parquet_records(data_dir, "hiring_events")),
        default=0,
    )
    ids = {row.pop("event_id") for row in actual}
    assert len(ids) == len(actual) and all(event_id > max_id for event_id in ids)
    assert_same_rows(actual, expected)
