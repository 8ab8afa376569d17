"""Round-trip-safe reading and writing of UTF-8 CSV with a header row.

Embedded quotes are doubled and backslashes are literal. Leading and trailing whitespace, line
breaks and microseconds are preserved. Nulls and empty strings are both read back as null.

Spark can split a file across tasks only if every record is a single line, so it helps to track
which files contain multiline records and to write those records to separate files. A file small
enough for one task is read whole, which is faster than reading it line by line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

# A field is either fully quoted with embedded quotes doubled, or contains no commas or quotes.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
FIELD = rf'"{QUOTED_TEXT}"|[^",]*+'

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to NUL, which the reader would then drop when it is next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ISO_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_BYTE_ORDER_MARK = r"'\uFEFF'"


def spans_lines(df: DataFrame) -> Column:
    """Return a predicate for rows that must be read in multiline mode.

    This applies when a field contains a line break. Spark's line-based reader also drops a leading
    byte order mark, and treats blank values in single-column data as empty lines.
    """
    if len(df.columns) == 1:
        return lit(True)
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    conditions = [
        f"contains(`{name}`, '{eol}')" for name in string_cols for eol in (r"\n", r"\r")
    ]
    if df.columns[0] in string_cols:
        conditions.append(f"startswith(`{df.columns[0]}`, {_BYTE_ORDER_MARK})")
    return expr(f"({' OR '.join(['false', *conditions])}) IS TRUE")


def has_odd_quotes(line_col: str) -> str:
    """Return a SQL predicate for lines with unbalanced quotes."""
    return f"""(octet_length({line_col}) - octet_length(replace({line_col}, '"'))) % 2 = 1"""


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write part files to a new directory, each with a header row."""
    writer = df.write.options(
        **_CSV_OPTIONS, lineSep="\n", timestampNTZFormat=_ISO_TIME
    )
    writer.partitionBy(*partition_by).csv(folder)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read `*.csv` files written by any tool, failing on a mismatched header or malformed record.

    Without a schema, all columns are strings. A parallel pre-scan of the large files finds those
    where a line has unbalanced quotes or a leading byte order mark. The other large files are then
    split across tasks.
    """
    lines = spark.read.text(path, lineSep="\n", pathGlobFilter="*.csv")
    header = lines.first()
    line_sep = "\r\n" if header and header.value.endswith("\r") else "\n"
    unsafe_df = lines.filter(
        f"{has_odd_quotes('value')} OR startswith(value, {_BYTE_ORDER_MARK})"
    )
    files = (
        unsafe_df.filter(_is_large_file(spark))
        .select("_metadata.file_path")
        .distinct()
        .collect()
    )
    unsplittable = col("_metadata.file_path").isin([row[0] for row in files])
    return read_csv_with_known_layout(spark, path, schema, unsplittable, line_sep)


def read_csv_with_known_layout(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    unsplittable: Column,
    line_sep: str = "\n",
) -> DataFrame:
    """Read CSV, given a predicate on `_metadata` that identifies files with multiline records."""

    def scan(multiline: bool) -> DataFrame:
        reader = spark.read.options(
            **_CSV_OPTIONS, lineSep=line_sep, pathGlobFilter="*.csv"
        )
        return reader.csv(
            path, schema, multiLine=multiline, mode="FAILFAST", enforceSchema=False
        )

    is_split = _is_large_file(spark) & ~unsplittable
    return (
        scan(multiline=False)
        .filter(is_split)
        .union(scan(multiline=True).filter(~is_split))
    )


def _is_large_file(spark: SparkSession) -> Column:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    max_bytes = java_utils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )
    return col("_metadata.file_size") > max_bytes
