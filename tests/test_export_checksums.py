"""Tests for verifying the integrity of published exports with checksums."""

import json
from unittest import mock

import pytest

from hireledger.plans.reports import audit_exports
from hireledger.sources import exports
from hireledger.sources.exports import (
    MARKER_FILE,
    CorruptExportError,
    IncompleteExportError,
    compute_content_stats,
    fetch_export,
    publish_csv,
)
from hireledger.sources.literals import create_literal_df

ROWS = [("a", None, 1), ("b", "", 2), ("b", None, 2)]


def table(spark, rows):
    return create_literal_df(
        spark, rows, "key STRING, note STRING, value INT"
    ).coalesce(1)


def corrupt_file(path, transform):
    """Corrupt a file and delete its .crc sidecar to bypass the local file system's checksum."""
    path.write_text(transform(path.read_text()))
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def test_checksum_depends_on_content_but_not_row_order(spark):
    expected = compute_content_stats(
        table(spark, ROWS[::-1]).repartition(3).replace("", None)
    )
    assert compute_content_stats(table(spark, ROWS)) == expected
    swapped_fields = [(None, "a", 1), *ROWS[1:]]
    edited_duplicates = [ROWS[0], *[("b", None, 3)] * 2]
    assert expected not in [
        compute_content_stats(table(spark, rows))
        for rows in (swapped_fields, edited_duplicates)
    ]
    assert compute_content_stats(table(spark, [])) == {"records": 0, "checksum": "0"}


def test_detects_corruption_when_record_count_is_unchanged(spark, tmp_path):
    publish_csv(table(spark, ROWS), str(tmp_path / "edited"))
    corrupt_file(
        tmp_path / "edited" / "part-00000.csv", lambda text: text.replace("1", "7")
    )
    (audit,) = audit_exports(spark, str(tmp_path), ["edited"]).collect()
    assert (audit.status, audit.records_promised, audit.records_found) == (
        "damaged",
        3,
        3,
    )
    with pytest.raises(CorruptExportError):
        fetch_export(spark, str(tmp_path / "edited"))


@pytest.mark.parametrize("rows", [ROWS, []])
def test_fetched_export_is_unaffected_by_republish(spark, tmp_path, rows):
    publish_csv(table(spark, rows), str(tmp_path))
    fetched_df = fetch_export(spark, str(tmp_path))
    publish_csv(table(spark, [("z", "z", 0)]), str(tmp_path))
    assert sorted(map(tuple, fetched_df.collect())) == [
        (key, None, value) for key, _, value in rows
    ]


def test_fetch_detects_concurrent_publish(spark, tmp_path):
    def republish_then_materialize(df):
        publish_csv(table(spark, [("c", None, 1), *ROWS[1:]]), str(tmp_path))
        return original_materialize(df)

    original_materialize = exports.materialize
    publish_csv(table(spark, ROWS), str(tmp_path))
    with mock.patch.object(exports, "materialize", republish_then_materialize):
        with pytest.raises(IncompleteExportError, match="anew"):
            fetch_export(spark, str(tmp_path))


def test_fetch_accepts_marker_without_checksum(spark, tmp_path):
    def remove_checksum(text):
        return json.dumps(
            {k: value for k, value in json.loads(text).items() if k != "checksum"}
        )

    publish_csv(table(spark, ROWS), str(tmp_path))
    corrupt_file(tmp_path / MARKER_FILE, remove_checksum)
    assert fetch_export(spark, str(tmp_path)).count() == len(ROWS)
