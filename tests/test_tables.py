"""Tests for table commits, store copies, scratch storage and compaction."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from hireledger.plans import compaction
from hireledger.sources.inputs import read_table
from hireledger.sources.literals import create_literal_df
from hireledger.sources.partitions import GRAINS, TimePartitioning
from hireledger.sources.scratch import (
    materialize,
    materialize_alone,
    scratch_folder,
    short_lived_scratch,
)
from hireledger.sources.store import Store
from hireledger.sources.table import Table
from tests.comparing import assert_same_rows, read_parquet_records
from tests.inspecting import list_parquet_files


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "things"))


@pytest.fixture
def rows(spark):
    return lambda **values: create_literal_df(
        spark, values.items(), "key STRING, value INT"
    )


def content(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_overwriting_table_from_itself_preserves_reader_snapshot(table, rows):
    snapshot_df = table.replace(rows(a=1))
    table.replace(table.read().selectExpr("key", "value + 1 AS value"))
    assert (snapshot_df.first().value, content(table)) == (1, [("a", 2)])


def test_commit_from_stale_version_fails(table, rows):
    stale_version = table.declare(rows().schema).current()
    table.replace(rows(b=2))
    with pytest.raises(FileExistsError):
        table.swap(stale_version, [], rows(a=1))
    assert content(table) == [("b", 2)]


@pytest.mark.parametrize(
    "periods", [None, TimePartitioning("date_add('2025-01-01', ascii(key))", "day")]
)
def test_upsert_updates_inserts_and_deletes_rows(spark, table, rows, periods):
    table.declare(rows().schema, periods)

    def upsert(*changes):
        changes_df = create_literal_df(
            spark, changes, "key STRING, value INT, gone BOOLEAN"
        )
        table.upsert(
            changes_df.filter("NOT gone"), ["key"], removed=changes_df.filter("gone")
        )
        return content(table)

    assert upsert(("a", 1, False), (None, 1, False), ("x", 1, True)) == [
        ("a", 1),
        (None, 1),
    ]
    assert upsert((None, 2, False), ("b", 2, False)) == [("a", 1), ("b", 2), (None, 2)]
    assert upsert(("a", 3, True), ("b", 3, True), (None, 3, False)) == [(None, 3)]
    assert upsert(("a", 4, False)) == upsert() == [("a", 4), (None, 3)]


@pytest.mark.parametrize("grain", GRAINS)
def test_partitioning_and_date_range_reads_handle_null_and_boundary_timestamps(
    spark, table, grain
):
    timestamps = [
        None,
        "0000-12-31",
        "0001-01-01",
        "2024-12-31 23:59:59",
        "2025-01-01",
        "+10000-01-01",
    ]
    df = create_literal_df(spark, enumerate(timestamps), "key INT, time STRING")
    df = df.selectExpr("key", "CAST(time AS TIMESTAMP_NTZ) AS time")
    table.declare(df.schema, TimePartitioning("time", grain)).append(df)
    table.upsert(df, ["key"])

    def read_keys(*date_range):
        return sorted(
            row.key for row in table.read_days(*date_range).select("key").collect()
        )

    assert read_keys() == [*range(6)] and read_keys(date(2025, 1, 1)) == [4, 5]
    assert read_keys(None, date(2024, 12, 31)) == [1, 2, 3]


def test_append_rejects_column_type_mismatch(table, rows):
    table.replace(rows(a=1))
    with pytest.raises(ValueError, match="value"):
        table.append(rows(b=2).selectExpr("key", "STRING(value) AS value"))


def test_missing_table_raises_file_not_found(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.copy_of(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError):
        table.read()


def test_store_copy_is_independent_of_source(spark, store, awkward, tmp_path):
    store.events.upsert(store.events.read().filter("job_id = 'JOB-2'"), ["event_id"])
    store_copy = Store.copy_of(spark, store.location, location=str(tmp_path / "copy"))
    store.events.replace(store.events.read().filter("false"))
    assert read_table(spark, store.location, "hiring_events").count() == 0
    assert_same_rows(
        store_copy.events.read(), read_parquet_records(awkward, "hiring_events")
    )


def test_short_lived_scratch_deletes_only_files_created_in_scope(rows):
    before_df = materialize(rows(a=1))
    with short_lived_scratch():
        scoped_files = materialize(rows(b=2)).inputFiles()
    after_df = materialize(rows(c=3))
    assert scoped_files and not any(
        Path(uri.removeprefix("file://")).exists() for uri in scoped_files
    )
    assert before_df.union(after_df).count() == 2


def test_materialize_alone_deletes_intermediate_files_and_keeps_result(rows):
    intermediates = []
    result_df = materialize_alone(
        lambda: intermediates.append(materialize(rows(a=1))) or intermediates[0]
    )
    assert not any(
        Path(uri.removeprefix("file://")).exists()
        for uri in intermediates[0].inputFiles()
    )
    assert result_df.first().value == 1


def session(master, checkpoint_dir):
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_folder_uses_configured_directory():
    folder = scratch_folder(session("yarn", "hdfs://shared/"), "rows")
    assert folder.startswith("hdfs://shared/rows-")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session("yarn", None), "rows")


def append_daily_rows(table, day_offset_expr, count, files):
    """Append synthetic rows dated 2025-01-01 plus `day_offset_expr` days, a SQL expression over `id`."""
    synthetic_df = table.spark.range(count, numPartitions=files).selectExpr(
        "id",
        "sha2(STRING(id), 512) AS noise",
        f"date_add('2025-01-01', INT({day_offset_expr})) AS day",
    )
    table.declare(synthetic_df.schema, TimePartitioning("day", "day")).append(
        synthetic_df
    )


def get_file_sizes(table):
    return [file.stat().st_size for file in list_parquet_files(table.current().folders)]


def test_compaction_uses_one_task_per_partition(table):
    append_daily_rows(table, "nullif(id % 12, 0)", count=240, files=2)
    expected_rows = content(table)
    compaction.compact_small_files(table)
    task_ids = [
        file.name.split("-")[1] for file in list_parquet_files(table.current().folders)
    ]
    assert len(task_ids) == len(set(task_ids)) == 12 and content(table) == expected_rows


def test_compaction_splits_large_partitions_into_files_of_bounded_size(table):
    append_daily_rows(table, "sign(id % 3)", count=9000, files=12)
    expected_rows = content(table)
    small_bytes = sum(get_file_sizes(table)) // 10
    compaction.compact_small_files(table, small_bytes=small_bytes)
    assert all(small_bytes <= size <= 2 * small_bytes for size in get_file_sizes(table))
    compacted_version = table.current()
    compaction.compact_small_files(table, small_bytes=small_bytes)
    assert table.current() == compacted_version and content(table) == expected_rows


def test_compaction_keeps_file_count_low_with_skewed_partitions(table):
    append_daily_rows(table, "least(id, 7)", count=6000, files=6)
    compaction.compact_small_files(table, small_bytes=sum(get_file_sizes(table)) // 3)
    assert len(get_file_sizes(table)) == 8
