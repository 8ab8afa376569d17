"""CSV exports at stable paths (`<folder>/part-NNNNN.csv`) that any tool can read.

An `_export.json` marker is stored with the part files, which are consistent only while `complete`
is true. A read is consistent if the marker shows the same complete `run` before and after it.
The marker also stores a checksum to detect edits that leave the record count unchanged.
"""

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from hireledger.sources.csv import read_csv_with_known_layout, spans_lines, write_csv
from hireledger.sources.files import Location, OwnFolder
from hireledger.sources.observing import write_with_metrics
from hireledger.sources.scratch import materialize

MARKER_FILE = "_export.json"

_PART_FILE_PATTERN = re.compile(r"part-\d{5,}\.csv")
_MULTILINE_COLUMN = "record_spans_lines"
_DIGEST_COLUMN = "record_digest"
# A sum is independent of row order and partitioning, and duplicate records do not cancel out.
_CONTENT_AGGREGATES = {
    "records": "count(*)",
    "checksum": f"STRING(nvl(sum(CAST({_DIGEST_COLUMN} AS DECIMAL(28, 0))), 0))",
}
# Object stores implement a rename as a copy, so renames run concurrently.
_PARALLEL_RENAMES = 32


class IncompleteExportError(OSError):
    """The export is missing or has not finished publishing."""


class CorruptExportError(OSError):
    """The part files do not match the record count or checksum in the marker."""


class ExportMarker(NamedTuple):
    """Contents of `_export.json`. Only parts from `multiline_from` on have multiline records."""

    run: str
    complete: bool
    columns: dict[str, str]
    records: int
    multiline_records: int
    parts: int
    multiline_from: str | None
    checksum: str | None = None

    def promises(self, records: int, checksum: str) -> bool:
        """Return whether the record count and the checksum, if the marker has one, match."""
        return records == self.records and self.checksum in (None, checksum)


def new_run_id() -> str:
    """Generate an ID shared by the exports of one run."""
    return uuid.uuid4().hex


def publish_csv(
    df: DataFrame, folder: str, run: str | None = None, in_order: bool = False
) -> DataFrame:
    """Publish `df` to `folder` and return a DataFrame that reads the published files.

    With `in_order`, reading the parts in name order preserves row order. Otherwise multiline
    records are written last, in separate parts, so that Spark can split all the others.

    All parts are staged in a hidden sibling directory. The marker is then set to incomplete, the
    existing parts are replaced in parallel, and the marker is set to complete. Leftover parts are
    overwritten with header-only files, which clears stale records without deleting any path. An
    interruption leaves either the previous export or one marked incomplete, which a rerun repairs.

    Raises `FileExistsError` if the directory contains unrelated CSV files, since they would be read
    with the export and must not be modified.
    """
    spark = df.sparkSession
    target = Location(spark, folder)
    base_path = f"{target.qualified()}/"
    existing = {
        path.removeprefix(base_path) for path in target.files() if path.endswith(".csv")
    }
    if unmanaged := sorted(
        name for name in existing if not _PART_FILE_PATTERN.fullmatch(name)
    ):
        raise FileExistsError(
            f"{folder} holds CSV files that no export made, such as {unmanaged[0]}"
        )

    staging_dir = OwnFolder(
        spark, target.qualified().rpartition("/")[0], prefix=".draft"
    )

    def stage_file(name: str, text: str) -> str:
        staging_dir.create_text(name, text)
        return f"{staging_dir.path}/{name}"

    def write_marker(marker: ExportMarker) -> None:
        target.publish(
            MARKER_FILE,
            stage_file(f"complete-{marker.complete}", json.dumps(marker._asdict())),
        )

    try:
        parts, stats = _write_parts(df, staging_dir, in_order)
        for name in (existing or {_part_name(0, len(parts))}) - parts.keys():
            parts[name] = stage_file(name, ",".join(df.columns) + "\n")
        stats |= {"columns": dict(df.dtypes), "parts": len(parts)}
        marker = ExportMarker(run or new_run_id(), complete=True, **stats)
        if target.holds(MARKER_FILE):
            write_marker(marker._replace(complete=False))
        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            list(pool.map(target.publish, parts, parts.values()))
        write_marker(marker)
    finally:
        staging_dir.remove()
    return _read_parts(spark, folder, marker)


def read_export_marker(spark: SparkSession, folder: str) -> ExportMarker | None:
    """Read the export marker in `folder`, or return None if it does not exist."""
    location = Location(spark, folder)
    if not location.holds(MARKER_FILE):
        return None
    return ExportMarker(**json.loads(location.read_text(MARKER_FILE)))


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read a published export with its recorded schema, failing if it is incomplete."""
    return _read_parts(spark, folder, _require_complete_marker(spark, folder))


def fetch_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return a materialized snapshot of an export, validated against its marker.

    `read_export` is lazy, so parts can be replaced mid-read. This function reads them once and
    computes the count and checksum in the same pass. Republishing does not affect the result.
    """
    marker = _require_complete_marker(spark, folder)
    df = _with_digest(_read_parts(spark, folder, marker))
    snapshot_df, stats = write_with_metrics(
        df,
        lambda observed_df: materialize(observed_df.drop(_DIGEST_COLUMN)),
        **_CONTENT_AGGREGATES,
    )
    if marker.promises(**stats):
        return snapshot_df
    if read_export_marker(spark, folder) != marker:
        raise IncompleteExportError(f"{folder} was published anew while it was read")
    raise CorruptExportError(f"{folder} holds other records than were published")


def compute_content_stats(df: DataFrame) -> dict:
    """Compute the `records` count and `checksum` that an export of `df` would have."""
    aggregates = (f"{sql} AS {name}" for name, sql in _CONTENT_AGGREGATES.items())
    return _with_digest(df).selectExpr(*aggregates).first().asDict()


def _require_complete_marker(spark: SparkSession, folder: str) -> ExportMarker:
    marker = read_export_marker(spark, folder)
    if not (marker and marker.complete):
        raise IncompleteExportError(f"{folder} holds no complete export")
    return marker


def _with_digest(df: DataFrame) -> DataFrame:
    def empty_to_null(name: str, dtype: str) -> Column:
        return expr(f"nullif(`{name}`, '')" if dtype == "string" else f"`{name}`")

    # xxhash64 skips nulls, so include null flags to detect a value moving into a null field.
    fields = [empty_to_null(*column) for column in df.dtypes]
    return df.withColumn(_DIGEST_COLUMN, xxhash64(*fields, *map(isnull, fields)))


def _read_parts(spark: SparkSession, folder: str, marker: ExportMarker) -> DataFrame:
    schema = StructType.fromDDL(
        ", ".join(f"`{name}` {dtype}" for name, dtype in marker.columns.items())
    )
    first_multiline = marker.multiline_from
    unsplittable = (
        col("_metadata.file_name") >= first_multiline if first_multiline else lit(False)
    )
    return read_csv_with_known_layout(spark, folder, schema, unsplittable)


def _write_parts(
    df: DataFrame, staging_dir: OwnFolder, in_order: bool
) -> tuple[dict[str, str], dict]:
    """Stage the part files. Return their paths by part name, and record stats for the marker."""
    partition_cols = [] if in_order else [_MULTILINE_COLUMN]
    _, stats = write_with_metrics(
        _with_digest(df).withColumn(_MULTILINE_COLUMN, spans_lines(df)),
        lambda observed_df: write_csv(
            observed_df.drop(*{_DIGEST_COLUMN, _MULTILINE_COLUMN} - {*partition_cols}),
            staging_dir.path,
            partition_cols,
        ),
        multiline_records=count_if(_MULTILINE_COLUMN),
        **_CONTENT_AGGREGATES,
    )

    def may_be_multiline(path: str) -> bool:
        return (
            stats["multiline_records"] > 0
            and f"/{_MULTILINE_COLUMN}=false/" not in path
        )

    paths = sorted(
        staging_dir.files(), key=lambda path: (may_be_multiline(path), len(path), path)
    )
    parts = {_part_name(number, len(paths)): path for number, path in enumerate(paths)}
    first_multiline = next(
        (name for name, path in parts.items() if may_be_multiline(path)), None
    )
    return parts, stats | {"multiline_from": first_multiline}


def _part_name(number: int, of: int) -> str:
    return f"part-{number:0{max(len(str(of - 1)), 5)}d}.csv"
