"""Parallel reader for CSV files that may contain malformed or multiline records.

Spark's built-in reader processes a multiline file in a single task, and one stray quote corrupts
all subsequent records. This module splits every file and reads it as lines. A multiline record
starts at a line with an odd number of quotes and ends at the next such line. Only those line ranges
are merged, and only if they form a valid record. All other lines are left unchanged, so a malformed
line never affects other lines and no text is lost.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hireledger.scaling.groups import (
    PrecedingAggregate,
    Groups,
    join_summary,
    running_by_window,
)
from hireledger.scaling.lookups import broadcast_if_small
from hireledger.sources.csv import FIELD, QUOTED_TEXT, has_odd_quotes
from hireledger.sources.scratch import materialize

MAX_RECORD_LINES = 10_000

_SPLIT_KEY = ["file_path", "file_block_start"]


def read_records(
    spark: SparkSession, path: str, num_fields: int, max_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Return `line_no`, `file_name` and `line_text`, one row per record of `num_fields` fields.

    `line_no` is the record's first line. Embedded line breaks are preserved and the trailing LF or
    CRLF is stripped. Lines that do not form a record within `max_lines` are returned individually.
    """
    lines = read_lines(spark, path)
    multiline_df = _find_multiline_records(lines, num_fields, max_lines)
    single_line_df = lines.join(
        _explode_line_ranges(multiline_df), "line_no", "left_anti"
    )
    strip_cr = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    records = single_line_df.union(
        multiline_df.select("first_line", "file_name", "line_text")
    )
    return records.withColumn("line_text", expr(strip_cr))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines and number them consecutively from 1 across files, in path order.

    Lines are numbered within each input split, then offset by the line count of the preceding
    splits. The numbering is independent of how files are split and does not shuffle the lines.
    """
    raw_lines = materialize(
        spark.read.text(path, lineSep="\n").selectExpr(
            *(f"_metadata.{name}" for name in (*_SPLIT_KEY, "file_name")),
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    splits = raw_lines.groupBy(_SPLIT_KEY).agg(
        expr("count(*) AS size"), expr("min(serial) AS start")
    )
    prefix_df = running_by_window(
        [], splits, _SPLIT_KEY, before=PrecedingAggregate("sum", "size")
    )
    offsets = prefix_df.selectExpr(*_SPLIT_KEY, "nvl(before, 0) + 1 - start AS shift")
    joined_df = join_summary(raw_lines, offsets, _SPLIT_KEY)
    return joined_df.selectExpr("serial + shift AS line_no", "file_name", "line_text")


def _find_multiline_records(
    lines: DataFrame, num_fields: int, max_lines: int
) -> DataFrame:
    """Return `first_line`, `last_line`, `file_name` and `line_text` for each multiline record."""
    may_close = _matches(f'{QUOTED_TEXT}"(?:,(?:{FIELD}))*+').alias("may_close")
    unbalanced_df = lines.filter(has_odd_quotes("line_text"))
    unbalanced_df = materialize(
        unbalanced_df.select("file_name", col("line_no").alias("last_line"), may_close)
    )
    line_ranges = (
        Groups(unbalanced_df, ["file_name"])
        .running(
            unbalanced_df,
            ["last_line"],
            first_line=PrecedingAggregate("max", "last_line"),
        )
        .filter(f"may_close AND last_line - first_line < {max_lines}")
    )
    sorted_lines = "sort_array(collect_list(struct(line_no, line_text))).line_text"
    records = materialize(
        lines.join(_explode_line_ranges(line_ranges), "line_no")
        .groupBy("first_line", "file_name")
        .agg(
            expr("max(line_no) last_line"),
            expr(rf"array_join({sorted_lines}, '\n') line_text"),
        )
        .filter(_matches(f"(?:(?:{FIELD}),){{{num_fields - 1}}}(?:{FIELD})"))
    )
    return records.join(
        broadcast_if_small(materialize(_find_spurious_records(records))),
        "first_line",
        "left_anti",
    )


def _find_spurious_records(records: DataFrame) -> DataFrame:
    """Return the `first_line` of each range between two records that falsely parses as a record.

    These ranges overlap the previous range by one line. In a chain of overlapping ranges, every
    second one is a false positive.
    """

    def select_alternate_ranges(
        df: DataFrame, running_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        aggregates = {
            "count": PrecedingAggregate("sum", "1"),
            "reach": PrecedingAggregate("max", "last_line"),
        }
        numbered_df = running_fn(df, ["first_line"], **aggregates).selectExpr(
            "file_name",
            "first_line",
            "nvl(count, 0) AS number",
            "reach <=> first_line AS chained",
        )
        chain_start = PrecedingAggregate("max", "if(chained, NULL, number)")
        chains = running_fn(numbered_df, ["first_line"], head=chain_start)
        return chains.filter("chained AND (number - head) % 2 = 1").select("first_line")

    line_ranges = records.drop("line_text")
    return Groups(line_ranges, ["file_name"]).in_order(
        line_ranges, select_alternate_ranges
    )


def _explode_line_ranges(line_ranges: DataFrame) -> DataFrame:
    line_numbers_sql = "explode(sequence(first_line, last_line)) AS line_no"
    return broadcast_if_small(
        materialize(line_ranges.selectExpr("first_line", line_numbers_sql))
    )


def _matches(pattern: str) -> Column:
    return col("line_text").rlike(rf"\A{pattern}\r?\z")
