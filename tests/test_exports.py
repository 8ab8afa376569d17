"""Tests for CSV round trips, splittable reads and detection of partially overwritten exports."""

import csv
import json
import threading
from pathlib import Path
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from hireledger.plans import reports
from hireledger.queries import kpis, plain_sql
from hireledger.sources.csv import read_csv
from hireledger.sources.exports import (
    MARKER_FILE,
    IncompleteExportError,
    publish_csv,
    read_export,
)
from hireledger.sources.files import Location
from hireledger.sources.inputs import read_dictionary
from hireledger.sources.literals import create_literal_df
from hireledger.sources.scratch import scratch_folder
from tests import by_hand
from tests.awkward import EDGE_CASE_TEXTS
from tests.comparing import (
    assert_same_rows,
    read_csv_records,
    records,
    run_duckdb_query,
    read_parquet_records,
)
from tests.settings import with_settings

SCHEMA = "key STRING, value INT"


@pytest.fixture
def rows(spark):
    return lambda **values: create_literal_df(spark, values.items(), SCHEMA)


@pytest.fixture
def small_splits(spark):
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        yield


def write_reference_csv(path, rows, line_end="\n"):
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, rows[0], lineterminator=line_end)
        writer.writeheader()
        writer.writerows(rows)


def count_nonempty_partitions(df):
    return df.select(spark_partition_id()).distinct().count()


@pytest.mark.parametrize("in_order", [False, True])
@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.text('a ,"\\\r\n\t\0#é'), st.datetimes()), min_size=40, max_size=40
    )
)
def test_csv_round_trips_through_spark_and_external_reader(spark, in_order, samples):
    input_rows = [
        (text, time, text[::-1])
        for text, time in samples + [(t, None) for t in EDGE_CASE_TEXTS]
    ]
    source_df = create_literal_df(
        spark, input_rows, "first STRING, time TIMESTAMP_NTZ, last STRING"
    )
    export_dir = scratch_folder(spark, "export")
    expected = records(source_df.replace("", None))
    assert_same_rows(publish_csv(source_df, export_dir, in_order=in_order), expected)
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        assert_same_rows(read_export(spark, export_dir), expected)
    csv_rows = [
        (r["first"], r["last"])
        for r in read_csv_records(Path(export_dir.removeprefix("file:")))
    ]
    assert sorted(csv_rows) == sorted((first, last) for first, _, last in input_rows)


def test_export_overwrites_previous_export_and_preserves_other_files(
    spark, rows, tmp_path
):
    export_dir = tmp_path / "an export"
    publish_csv(spark.range(0, 100, 1, 5), str(export_dir))
    unrelated_files = [tmp_path / "other.csv", export_dir / "notes.txt"]
    for path in unrelated_files:
        path.write_text("mine")
    publish_csv(rows(a=1, b=None), str(export_dir))
    assert read_csv_records(export_dir) == [
        {"key": "a", "value": "1"},
        {"key": "b", "value": ""},
    ]
    assert publish_csv(rows(), str(export_dir)).count() == 0
    assert {part.read_text() for part in export_dir.glob("*.csv")} == {"key,value\n"}
    assert all(path.read_text() == "mine" for path in unrelated_files)


@pytest.mark.parametrize("in_order", [False, True])
def test_empty_initial_export_writes_header(rows, tmp_path, in_order):
    assert publish_csv(rows(), str(tmp_path), in_order=in_order).collect() == []
    assert [part.read_text() for part in tmp_path.glob("*.csv")] == ["key,value\n"]


def test_failed_export_preserves_previous_export(spark, rows, tmp_path):
    publish_csv(rows(a=1), str(tmp_path))
    failing_df = (
        rows(b=2)
        .repartition(2)
        .selectExpr("STRING(raise_error('simulated stop')) AS key")
    )
    with pytest.raises(Exception, match="simulated stop"):
        publish_csv(failing_df, str(tmp_path))
    assert read_csv_records(tmp_path) == [{"key": "a", "value": "1"}]
    assert records(read_export(spark, str(tmp_path))) == [{"key": "a", "value": 1}]


def test_export_rejects_directory_with_unrelated_csv_files(rows, tmp_path):
    (tmp_path / "mine.csv").write_text("mine")
    with pytest.raises(FileExistsError, match="mine.csv"):
        publish_csv(rows(a=1), str(tmp_path))


def test_partial_overwrite_is_detected_on_read_and_repaired_by_rerun(spark, tmp_path):
    def make_version_df(version):
        return spark.range(0, 30, 1, 3).selectExpr(
            f"'{version}' AS key", "INT(id) AS value"
        )

    def fail_on_second_part(location, name, staged_path):
        if name == "part-00001.csv":
            raise RuntimeError("simulated stop")
        original_publish(location, name, staged_path)

    original_publish = Location.publish
    export_dir = str(tmp_path)
    publish_csv(make_version_df("old"), export_dir)
    with mock.patch.object(Location, "publish", fail_on_second_part):
        with pytest.raises(RuntimeError, match="simulated stop"):
            publish_csv(make_version_df("new"), export_dir)
    assert {row["key"] for row in read_csv_records(tmp_path)} == {"old", "new"}
    assert not json.loads((tmp_path / MARKER_FILE).read_text())["complete"]
    with pytest.raises(IncompleteExportError):
        read_export(spark, export_dir)

    publish_csv(make_version_df("new"), export_dir)
    assert_same_rows(read_export(spark, export_dir), records(make_version_df("new")))


def test_part_files_are_published_concurrently(spark, tmp_path):
    def publish_after_barrier(location, name, staged_path):
        if name != MARKER_FILE:
            barrier.wait()
        original_publish(location, name, staged_path)

    original_publish = Location.publish
    barrier = threading.Barrier(6, timeout=30)
    with mock.patch.object(Location, "publish", publish_after_barrier):
        assert publish_csv(spark.range(0, 60, 1, 6), str(tmp_path)).count() == 60


def test_audit_reports_status_of_each_export(spark, rows, tmp_path):
    names = ["whole", "padded", "cut", "withdrawn"]
    for name in names:
        publish_csv(rows(a=1, b=2).coalesce(1), str(tmp_path / name))
    # Deliberately corrupt three exports: an extra part, a truncated part and an incomplete marker.
    (tmp_path / "padded" / "part-00001.csv").write_text("key,value\nc,3\n")
    (tmp_path / "cut" / "part-00000.csv").write_text("key,value\na,")
    incomplete_export = Location(spark, str(tmp_path / "withdrawn"))
    incomplete_export.create_text(
        "new", incomplete_export.read_text(MARKER_FILE).replace("true", "false")
    )
    incomplete_export.publish(MARKER_FILE, f"{incomplete_export.qualified()}/new")

    audit_df = reports.audit_exports(spark, str(tmp_path), [*names, "absent"])
    assert [
        (row.status, row.from_one_run, row.records_found) for row in audit_df.collect()
    ] == [
        ("complete", False, 2),
        ("damaged", False, 3),
        ("damaged", False, None),
        ("incomplete", False, None),
        ("missing", False, None),
    ]


@pytest.mark.usefixtures("small_splits")
def test_export_with_few_multiline_records_remains_splittable(spark, tmp_path):
    key_expr = r"if(id % 500 = 0, 'two\nlines', 'one, \"quoted\"') AS key"
    source_df = spark.range(0, 2000, 1, 1).selectExpr(key_expr, "INT(id) AS value")
    published_df = publish_csv(source_df, str(tmp_path))
    assert (
        len([*tmp_path.glob("*.csv")]) == 2
        and count_nonempty_partitions(published_df) > 10
    )
    assert_same_rows(published_df, records(source_df))


@pytest.mark.usefixtures("small_splits")
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_external_csv_is_split_across_partitions(spark, tmp_path, line_end):
    input_dir = tmp_path / "from elsewhere"
    schema = StructType.fromDDL(SCHEMA)
    input_dir.mkdir()
    single_line_rows = [{"key": f' "é", \\{i} ', "value": i} for i in range(2000)]
    write_reference_csv(input_dir / "large.csv", single_line_rows, line_end)
    assert (
        count_nonempty_partitions(read_csv(spark, str(input_dir / "large.csv"), schema))
        > 10
    )

    multiline_rows = [{"key": f'a\n"b",{i}\r\n\nc', "value": i} for i in range(2000)]
    write_reference_csv(input_dir / "line breaks.csv", multiline_rows, line_end)
    bom_rows = [{"key": "\ufeffa", "value": i} for i in range(2000)]
    write_reference_csv(input_dir / "marks.csv", bom_rows, line_end)
    combined_df = read_csv(spark, str(input_dir), schema)
    assert count_nonempty_partitions(combined_df) > 10
    assert_same_rows(combined_df, single_line_rows + multiline_rows + bom_rows)


def test_read_csv_rejects_reordered_columns(spark, tmp_path):
    write_reference_csv(tmp_path / "swapped.csv", [{"value": 1, "key": 2}])
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), StructType.fromDDL(SCHEMA)).collect()


def test_queries_read_csv_directory(spark, awkward, tmp_path):
    for name in "candidates", "hiring_events", "metric_dictionary":
        write_reference_csv(
            tmp_path / f"{name}.csv", read_parquet_records(awkward, name), "\r\n"
        )
    expected = by_hand.replace_empty_with_null(
        read_parquet_records(awkward, "metric_dictionary")
    )
    assert_same_rows(read_dictionary(spark, str(tmp_path)), expected)
    expected_summary = run_duckdb_query(awkward, plain_sql()["kpi_summary"])
    assert_same_rows(kpis.kpi_summary(spark, str(tmp_path)), expected_summary)
