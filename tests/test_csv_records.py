"""Tests for parsing multiline CSV records across input splits and next to malformed lines."""

import csv
import io
import random

import pytest

from hireledger.scaling.lookups import BROADCAST_LIMIT_SETTING
from hireledger.sources.csv_records import read_lines, read_records
from tests.settings import NO_BROADCAST, with_settings

SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "2k"}


def written(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def write_files(folder, line_ending, **files):
    """Write CSV files and return (starting line number, file name, text) for each record."""
    expected, line_number = [], 1
    for name, records in files.items():
        (folder / f"{name}.csv").write_bytes(
            "".join(record + line_ending for record in records).encode()
        )
        for record in records:
            expected.append((line_number, f"{name}.csv", record))
            line_number += 1 + record.count("\n")
    return expected


def read_sorted_records(spark, folder, **options):
    return sorted(map(tuple, read_records(spark, str(folder), 4, **options).collect()))


def generate_random_records(seed, count):
    rng = random.Random(seed)
    tokens = ["a", "é", " ", ",", '"', "\\", "\n", "\r\n", "\r"]
    return [
        written("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(4))
        for _ in range(count)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reassembles_records_across_split_boundaries(spark, tmp_path, line_end):
    expected = write_files(
        tmp_path,
        line_end,
        a=generate_random_records(1, 60),
        b=generate_random_records(2, 900),
    )
    with with_settings(spark, SMALL_SPLITS):
        assert read_sorted_records(spark, tmp_path) == expected


@pytest.mark.usefixtures("tiny_tasks")
def test_parses_multiline_records_without_broadcast(spark, tmp_path):
    # The end of each record combined with the start of the next also parses as a valid record.
    ambiguous_records = [written(["a", "\n", "b", "c"])] * 5
    expected = write_files(
        tmp_path, "\n", a=generate_random_records(3, 200) + ambiguous_records
    )
    with with_settings(spark, NO_BROADCAST | {BROADCAST_LIMIT_SETTING: "0"}):
        assert read_sorted_records(spark, tmp_path) == expected


def test_single_file_is_read_by_multiple_tasks(spark, tmp_path):
    write_files(tmp_path, "\n", a=generate_random_records(4, 1500))
    with with_settings(spark, SMALL_SPLITS):
        assert len(read_lines(spark, str(tmp_path)).inputFiles()) > 10


def test_unbalanced_quote_does_not_consume_valid_records(spark, tmp_path):
    # Deliberately malformed lines that are truncated or contain an extra quote.
    truncated = '1,"cut off'
    extra_quote = '2,5" disk,c,d'
    orphan_tail = 'rest",c,d'
    single_line = "3,b,c,d"
    multiline = '4,"two\nlines","and\n\nmore",d'
    records = [
        truncated,
        single_line,
        multiline,
        extra_quote,
        multiline,
        truncated,
        "",
        'too few",d',
        single_line,
        truncated,
    ]
    expected = write_files(tmp_path, "\n", a=records, b=[orphan_tail, multiline])
    assert read_sorted_records(spark, tmp_path) == expected


def test_record_exceeding_max_lines_is_returned_as_separate_lines(spark, tmp_path):
    write_files(tmp_path, "\n", a=['1,"x\ny",c,d', '2,"x\ny\nz",c,d'])
    records = [
        record for _, _, record in read_sorted_records(spark, tmp_path, max_lines=2)
    ]
    assert records == ['1,"x\ny",c,d', '2,"x', "y", 'z",c,d']


def test_empty_file_returns_no_records(spark, tmp_path):
    assert write_files(tmp_path, "\n", a=[]) == read_sorted_records(spark, tmp_path)
