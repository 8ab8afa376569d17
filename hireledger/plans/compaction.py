"""Compact the small files left by loads by repartitioning them. Row data is unchanged."""

import time
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import cache, partial
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, expr, lit, map_from_arrays, pmod, xxhash64

from hireledger.plans.parallel import run_in_parallel
from hireledger.sources.files import Location
from hireledger.sources.literals import create_literal_df
from hireledger.sources.markers import Version
from hireledger.sources.observing import write_with_metrics
from hireledger.sources.partitions import GRAINS, TimePartitioning, date_literals
from hireledger.sources.store import LAYOUTS, STORE_TABLES, Store
from hireledger.sources.table import Table, period_of

SMALL_FILE_BYTES = 64 * 2**20
# A table may have this many partitions regardless of their size.
FEW_PARTITIONS_THRESHOLD = 8
# Maximum size one task compacts into one file, in multiples of the small-file threshold. The second
# factor handles one large partition among nearly empty ones, where the first would leave too many
# files with an average size below half the threshold.
_COMPACTION_SIZE_FACTORS = (2, 5)

_REPORT_SCHEMA = (
    "table_name STRING, rows_before LONG, files_before LONG, rows_after LONG, files_after LONG,"
    " partitioned_by STRING, superseded_files_left LONG"
)


class TableStats:
    """Table statistics cached for one compaction, which is safe as written folders are immutable.

    Compaction never moves a row to another day, so `days` is valid for every version it creates.
    """

    def __init__(self, table: Table):
        version = table.current()
        self.read = cache(
            lambda *folders: table.read(table.current()._replace(folders=folders))
        )
        self.sizes = cache(lambda *folders: folder_sizes(table, folders))
        self.days = _rows_per_day(self.read(*version.folders), version.periods)
        self.counts = {version.number: sum(day.rows for day in self.days)}

    def rows_and_files(self, version: Version) -> tuple[int, int]:
        """Return a version's row and file counts, reusing any row count from a read or write."""
        if version.number not in self.counts:
            self.counts[version.number] = self.read(*version.folders).count()
        file_count = sum(folder.files for folder in self.sizes(*version.folders))
        return self.counts[version.number], file_count


def _rows_per_day(df: DataFrame, periods: TimePartitioning) -> list[Row]:
    """Collect the row count of each non-empty day, with its period start for each grain."""
    daily_counts = df.groupBy(
        periods._replace(grain="day").start().alias("day")
    ).count()
    period_starts = [
        TimePartitioning("day", grain).start().alias(grain) for grain in GRAINS
    ]
    return daily_counts.select(*period_starts, col("count").alias("rows")).collect()


def compact_store(store: Store, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Compact the system-of-record tables and report their row and file counts before and after."""

    def compact_table(name: str) -> tuple:
        table = store.table(name)
        stats = TableStats(table)
        before = stats.rows_and_files(table.current())
        while True:
            version_number = table.current().number
            fit_partition_grain(table, LAYOUTS[name].periods.grain, small_bytes, stats)
            compact_small_files(table, small_bytes=small_bytes, inventory=stats)
            # Repeat until stable: merged files compress better and can fall below the threshold.
            if table.current().number == version_number:
                break
        vacuum_own_folders(table)
        superseded_file_count = sum(
            folder.files for folder in superseded_folders(table)
        )
        after = stats.rows_and_files(table.current())
        return (
            name,
            *before,
            *after,
            table.current().periods.grain,
            superseded_file_count,
        )

    reports = run_in_parallel(
        store.spark, {name: partial(compact_table, name) for name in STORE_TABLES}
    )
    return create_literal_df(store.spark, reports.values(), _REPORT_SCHEMA)


def fit_partition_grain(
    table: Table,
    finest_grain: str,
    small_bytes: int = SMALL_FILE_BYTES,
    inventory: TableStats | None = None,
) -> None:
    """Partition a table by the finest grain, starting at `finest_grain`, that suits its size.

    A grain qualifies if its partitions are few or average at least `small_bytes`. This avoids
    over-partitioning a small table, and restores daily partitions once it has grown.
    Merged partitions are compacted in the same write, since their sizes are known. Otherwise rows
    are distributed using the sizes that Spark measures during the shuffle.
    """
    inventory = inventory or TableStats(table)
    version = table.current()
    grains = GRAINS[GRAINS.index(finest_grain) :]
    days = inventory.days
    folders = inventory.sizes(*version.folders)
    current_grain = version.periods.grain
    max_partitions = max(
        sum(folder.bytes for folder in folders) // small_bytes, FEW_PARTITIONS_THRESHOLD
    )
    target_grain = next(
        grain for grain in grains if len({day[grain] for day in days}) <= max_partitions
    )
    if target_grain == current_grain:
        table.lay_out()
        return
    periods = version.periods._replace(grain=target_grain)
    df = inventory.read(*version.folders)
    swap = partial(table.swap, version._replace(periods=periods), version.folders)
    is_merge = GRAINS.index(target_grain) > GRAINS.index(current_grain) and all(
        map(period_of, version.folders)
    )
    if is_merge and days:
        sizes = _merged_sizes(folders, days, current_grain, target_grain)
        repartitioned = _repartition_by_target_file(
            df, periods, _target_file_counts(sizes, folders, 0, small_bytes)
        )
        _, metrics = write_with_metrics(repartitioned, swap, written="count(*)")
        inventory.counts[version.number + 1] = metrics["written"]
    else:
        swap(df, gather=True)


def _merged_sizes(
    folders: Sequence[Row], days: Sequence[Row], fine_grain: str, coarse_grain: str
) -> Counter:
    """Estimate the bytes per coarse partition. A week spanning two is prorated by row count."""
    sizes = Counter()
    row_counts = Counter()
    merged_sizes = Counter()
    for folder in folders:
        sizes[period_of(folder.path)] += folder.bytes
    for day in days:
        row_counts[day[fine_grain]] += day.rows
    for day in days:
        merged_sizes[day[coarse_grain]] += (
            sizes[day[fine_grain]] * day.rows // row_counts[day[fine_grain]]
        )
    return merged_sizes


def compact_small_files(
    table: Table,
    periods: Collection[date | None] | None = None,
    small_bytes: int = SMALL_FILE_BYTES,
    inventory: TableStats | None = None,
) -> None:
    """Compact small-file folders in `periods` (default: all) to files of up to twice `small_bytes`.

    Folders of large files and partitions with only one small file are skipped.
    """
    version = table.current()
    selected_paths = [
        f for f in version.folders if periods is None or period_of(f) in periods
    ]
    folders = (
        inventory.sizes(*selected_paths)
        if inventory
        else folder_sizes(table, selected_paths)
    )
    small_file_folders = [f for f in folders if f.bytes < f.files * small_bytes]
    file_counts, sizes = Counter(), Counter()
    for folder in small_file_folders:
        file_counts[period_of(folder.path)] += folder.files
        sizes[period_of(folder.path)] += folder.bytes
    bytes_to_compact = {
        period: sizes[period] for period in file_counts if file_counts[period] > 1
    }
    if not bytes_to_compact:
        return
    retained_count = sum(f.files for f in folders) - sum(
        file_counts[period] for period in bytes_to_compact
    )
    target_counts = _target_file_counts(
        bytes_to_compact, folders, retained_count, small_bytes
    )
    source_paths = [
        folder.path
        for folder in small_file_folders
        if period_of(folder.path) in target_counts
    ]
    df = table.read(version._replace(folders=source_paths))
    table.swap(
        version,
        source_paths,
        _repartition_by_target_file(df, version.periods, target_counts),
    )


def _target_file_counts(
    sizes: Mapping[date | None, int],
    folders: Sequence[Row],
    retained_count: int,
    small_bytes: int,
) -> dict[date | None, int]:
    """Return the output file count per partition, given `retained_count` files kept in `folders`."""
    max_files = max(
        2 * sum(f.bytes for f in folders) // small_bytes, FEW_PARTITIONS_THRESHOLD
    )
    for factor in _COMPACTION_SIZE_FACTORS:
        target_counts = {
            period: size // (factor * small_bytes) + 1 for period, size in sizes.items()
        }
        if retained_count + sum(target_counts.values()) <= max_files:
            break
    return target_counts


def _repartition_by_target_file(
    df: DataFrame, periods: TimePartitioning | None, files: Mapping[date | None, int]
) -> DataFrame:
    """Repartition so that each period has one dedicated task per target file.

    Partition ids are assigned explicitly, because hash partitioning would give some tasks several
    files and others none.
    """
    *offsets, num_partitions = accumulate(files.values(), initial=0)
    if not periods:
        return df.repartition(num_partitions)
    offset, file_count = (
        map_from_arrays(array(date_literals(files)), lit(values))[periods.start()]
        for values in (offsets, [*files.values()])
    )
    partition_id = offset + pmod(xxhash64(*df.columns), file_count)
    return df.repartitionById(num_partitions, partition_id.cast("int"))


def vacuum_own_folders(table: Table, grace_seconds: float = 0) -> None:
    """Delete folders written by this Spark application once unreferenced for `grace_seconds`.

    Folders written by other applications may still be used by their readers or by copies of the
    store, so they are left to a retention policy.
    """
    current_paths = table.current().folders
    now = time.monotonic()
    referenced_paths = {
        *current_paths,
        *(path.rpartition("/")[0] for path in current_paths),
    }
    for folder, unused_since in list(table.own_folders.items()):
        if folder.path not in referenced_paths:
            table.own_folders[folder] = unused_since or now
            if now - table.own_folders[folder] >= grace_seconds:
                folder.remove()
                del table.own_folders[folder]


def superseded_folders(table: Table) -> list[Row]:
    """Return the sizes of folders the table no longer uses. Call only while no job is writing."""
    root_paths = (
        [table.location] if Location(table.spark, table.location).exists() else []
    )
    current_paths = set(table.current().folders)
    return sorted(
        folder
        for folder in folder_sizes(table, root_paths)
        if folder.path not in current_paths
    )


def folder_sizes(table: Table, paths: Collection[str]) -> list[Row]:
    """List `paths` recursively with Spark and return each folder's `path`, `files` and `bytes`."""
    if not paths:
        return []
    files = table.spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    folders = files.groupBy(expr("regexp_replace(path, '/[^/]*$', '') AS path"))
    return folders.agg(
        expr("count(*) AS files"), expr("sum(length) AS bytes")
    ).collect()
