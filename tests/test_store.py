"""Tests for store tables: partitioning, ID high-water marks and multi-table commits."""

import json
import re
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import expr

from hireledger.operators import integrity
from hireledger.plans import compaction, quality, reconciliation, verification
from hireledger.queries import AS_OF, audit, plain_sql
from hireledger.sources.store import Store
from hireledger.sources.table import period_of
from tests import by_hand
from tests.building import application, make_dataframe
from tests.comparing import (
    assert_same_rows,
    records,
    run_duckdb_query,
    read_parquet_records,
)
from tests.inspecting import list_parquet_files, plans_written, unreadable
from tests.settings import with_settings

WEEKS = [date(2025, 1, 6) + timedelta(weeks=offset) for offset in range(3)]


@pytest.fixture
def weekly(spark, tmp_path):
    """Return a store with three load weeks of two intact offers each; 3 and 5 are pending."""
    offers = [
        application(event_id, "ann", "2025-01-01", 1, 2, 3, 4, offer_payload="{}")
        | {"offer_hash": by_hand.compute_seal({})}
        | {"verification_status": "pending" if event_id in (3, 5) else "verified"}
        | {
            "created_at": datetime.fromordinal(
                WEEKS[event_id // 2].toordinal() + event_id % 2 * 6
            )
        }
        for event_id in range(6)
    ]
    store = Store(spark, str(tmp_path / "weekly")).initialise()
    store.events.append(make_dataframe(spark, "hiring_events", offers))
    return store


def outside(table, *periods):
    return [
        folder for folder in table.current().folders if period_of(folder) not in periods
    ]


def test_reconciliation_prunes_partitions_outside_date_range(weekly):
    with unreadable(outside(weekly.events, WEEKS[1])):
        assert reconciliation.reconcile_status(
            weekly, WEEKS[1], date(2025, 1, 18)
        ).isEmpty()
        reconciliation.reconcile_status(weekly, date(2025, 1, 15), date(2025, 1, 19))
    pending_df = weekly.events.read().filter("verification_status = 'pending'")
    assert [row.event_id for row in pending_df.collect()] == [
        5
    ] and weekly.events.read().count() == 6


def test_reconciliation_fails_on_concurrent_write_conflict(weekly):
    def correct_after_concurrent_delete(events_df):
        weekly.events.remove(events_df.filter("event_id = 3"), ["event_id"])
        return original_status_corrections(events_df)

    original_status_corrections = integrity.status_corrections
    with mock.patch.object(
        integrity, "status_corrections", correct_after_concurrent_delete
    ):
        with pytest.raises(FileExistsError, match="another writer"):
            reconciliation.reconcile_status(weekly)
    assert weekly.events.read().count() == 5


def test_commit_marker_lists_folders_readable_as_plain_parquet(spark, weekly):
    reconciliation.reconcile_status(weekly)
    marker = max(Path(weekly.location, "_commits").glob("*.json")).read_text()
    folders = [
        f"{weekly.location}/{f}" for f in json.loads(marker)["hiring_events"]["folders"]
    ]
    assert ".parquet" not in marker and len(folders) == len(WEEKS)
    assert_same_rows(spark.read.parquet(*folders), records(weekly.events.read()))


def test_verification_run_prunes_partitions_by_load_date(weekly):
    with unreadable(outside(weekly.events, WEEKS[2])):
        assert (
            verification.verification_run(weekly, AS_OF, first_day=WEEKS[2]).count()
            == 2
        )


def test_verification_days_prunes_log_partitions_outside_date_range(
    spark, sample, tmp_path
):
    store = Store.copy_of(spark, sample, ["verification_log"], str(tmp_path))
    store.log.lay_out()
    february = [date(2025, 2, day) for day in range(1, 29)]
    daily_rows = run_duckdb_query(sample, plain_sql()["verification_days"])
    expected = [row for row in daily_rows if row["day"] in february]
    with unreadable(outside(store.log, *february)):
        for data_dir in sample, store.location:
            actual_df = audit.verification_days(
                spark, data_dir, february[0], february[-1]
            )
            assert_same_rows(actual_df, expected)
    assert 0 < len(expected) < len(daily_rows)


def test_recent_verifications_reads_only_latest_partitions(
    spark, sample, awkward, store, tmp_path
):
    def assert_recent_entries_match(target_store, data_dir):
        expected = run_duckdb_query(data_dir, plain_sql()["recent_verifications"])
        assert_same_rows(
            audit.recent_verifications(spark, target_store.location), expected
        )

    daily_store = Store.copy_of(
        spark, sample, ["verification_log"], str(tmp_path / "daily")
    )
    assert_recent_entries_match(daily_store, sample)
    daily_store.log.lay_out()
    with unreadable(
        f for f in daily_store.log.current().folders if period_of(f) < date(2025, 3, 1)
    ):
        assert_recent_entries_match(daily_store, sample)
    store.log.lay_out()
    assert_recent_entries_match(store, awkward)


def test_empty_store_supports_quality_checks_reconciliation_and_compaction(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path)).initialise()
    assert (
        sum(row.findings for row in quality.quality_report(store, AS_OF).collect()) == 1
    )
    assert reconciliation.reconcile_status(store).isEmpty()
    assert {row.files_after for row in compaction.compact_store(store).collect()} == {0}


def test_transaction_reads_own_writes_and_commits_atomically(store):
    def count_rows(target_store):
        return [df.count() for df in target_store.read("candidates", "hiring_events")]

    before = count_rows(store)
    snapshot = store.pinned()
    with store.transaction() as txn:
        txn.candidates.clear()
        txn.events.append(txn.events.read())
        assert count_rows(txn) == [0, 2 * before[1]] and count_rows(store) == before
    assert count_rows(store) == count_rows(txn) and count_rows(snapshot) == before


def test_failed_transaction_rolls_back(store):
    initial_version = store.candidates.current()
    with pytest.raises(ValueError, match="mistyped"), store.transaction() as txn:
        txn.candidates.clear()
        txn.events.append(txn.log.read())
    assert store.candidates.current() == initial_version


def test_concurrent_writes_to_different_tables_do_not_conflict(store):
    with store.transaction() as txn:
        txn.candidates.clear()
        store.log.clear()
    assert not store.candidates.current().folders and not store.log.current().folders


def test_initialise_supports_existing_hive_partitioned_table(spark, awkward, tmp_path):
    log_df = spark.read.parquet(f"{awkward}/verification_log.parquet").filter(
        "result != ''"
    )
    log_df.write.partitionBy("result").parquet(
        str(tmp_path / "verification_log.parquet")
    )
    assert_same_rows(
        Store(spark, str(tmp_path)).initialise().log.read(), records(log_df)
    )


def make_store_with_daily_log(spark, store_dir, day_offsets, notes_expr="NULL"):
    """Create a store with one log entry per day offset from 2025-01-01, using each ID twice."""
    store = Store(spark, str(store_dir)).initialise()
    start = datetime(2025, 1, 1)
    entries = [
        {
            "log_id": index // 2,
            "verified_at": None if offset is None else start + timedelta(offset),
        }
        for index, offset in enumerate(day_offsets)
    ]
    log_df = make_dataframe(spark, "verification_log", entries).withColumn(
        "notes", expr(f"STRING({notes_expr})")
    )
    store.log.append(log_df.repartition(2))
    return store


def test_compaction_lists_each_version_once_and_writes_each_row_once(spark, tmp_path):
    store = make_store_with_daily_log(spark, tmp_path, [None, *range(70)] * 6)
    expected = records(store.log.read())
    files = list_parquet_files(store.log.current().folders)
    patcher = mock.patch.object(
        compaction, "folder_sizes", wraps=compaction.folder_sizes
    )
    # An advisory partition size this small makes Spark split every month when it rebalances.
    small_partitions = with_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    )
    with small_partitions, patcher as listing_spy, plans_written() as plans:
        report = {row[0]: row[1:] for row in compaction.compact_store(store).collect()}
    paths = [tuple(call.args[1]) for call in listing_spy.call_args_list if call.args[1]]
    assert len(plans) == 1 and len(paths) == len(set(paths)) == 3
    assert report["verification_log"] == (426, len(files), 426, 4, "month", 0)
    assert_same_rows(store.log.read(), expected)


def test_merged_partition_files_are_sized_by_bytes_not_row_count(spark, tmp_path):
    padding_expr = (
        "concat_ws('', transform(sequence(1, 100), n -> md5(concat(n, '/', log_id))))"
    )
    day_offsets = [*range(0, 56, 4)] * 60
    log = make_store_with_daily_log(
        spark,
        tmp_path,
        day_offsets,
        f"if(month(verified_at) = 2, {padding_expr}, NULL)",
    ).log
    expected = records(log.read())
    small_file_bytes = (
        sum(file.stat().st_size for file in list_parquet_files(log.current().folders))
        // 7
    )
    compaction.fit_partition_grain(log, "month", small_file_bytes)
    jan_files, feb_files = (
        list_parquet_files([folder]) for folder in log.current().folders
    )
    assert len(jan_files) == 1 and all(
        file.stat().st_size <= 2 * small_file_bytes for file in feb_files
    )
    assert_same_rows(log.read(), expected)


def test_compaction_preserves_rows_appended_after_stats_collection(spark, tmp_path):
    log = make_store_with_daily_log(spark, tmp_path, range(70)).log
    stats = compaction.TableStats(log)
    log.append(
        make_dataframe(
            spark, "verification_log", [{"verified_at": datetime(2026, 1, 1)}]
        )
    )
    expected = records(log.read())
    compaction.fit_partition_grain(log, "day", inventory=stats)
    assert stats.rows_and_files(log.current()) == (71, 4)
    assert_same_rows(log.read(), expected)


def test_partition_grain_is_monthly_for_small_log_and_daily_for_large_log(
    spark, sample, tmp_path
):
    log = Store.copy_of(spark, sample, ["verification_log"], str(tmp_path)).log
    max_id = max(
        row["log_id"] for row in read_parquet_records(sample, "verification_log")
    )
    for small_file_bytes, grain in (compaction.SMALL_FILE_BYTES, "month"), (100, "day"):
        compaction.fit_partition_grain(log, "day", small_file_bytes)
        assert (log.current().periods.grain, log.current().highest_id) == (
            grain,
            max_id,
        )
    assert_same_rows(log.read(), read_parquet_records(sample, "verification_log"))
