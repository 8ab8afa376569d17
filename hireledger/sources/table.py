"""Versioned tables stored as partitioned Parquet: `<table>/write=<name>/period=<start date>/`.

Spark handles file listing, partition discovery and pruning. Each change is a single Spark write to
a new folder, published by a commit marker, because Spark's append and overwrite modes can leave
partial writes. An update rewrites only the affected partitions.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from hireledger.functions.joins import join_null_safe
from hireledger.sources.files import Location, OwnFolder
from hireledger.sources.literals import empty_table
from hireledger.sources.markers import Draft, Markers, Receipt, Version
from hireledger.sources.observing import write_with_metrics
from hireledger.sources.partitions import (
    SINGLE_PARTITION,
    PARTITION_COLUMN,
    TimePartitioning,
    date_literals,
)
from hireledger.sources.scratch import materialize

_PARTITION_PATH_PATTERN = re.compile(
    rf"(?P<root>.*)/write=[^/]+/{PARTITION_COLUMN}=(?P<day>[^/]+)"
)

# Per table, maps each folder written by this application to when it was first seen unreferenced.
_OWN_FOLDERS: dict[str, dict[OwnFolder, float | None]] = defaultdict(dict)


def period_of(folder: str) -> date | None:
    """Return a folder's partition date, or None if it is not a partition (e.g. external data)."""
    match = _PARTITION_PATH_PATTERN.fullmatch(folder)
    return match and date.fromisoformat(match["day"])


class Table:
    """A versioned table at `location`. Uses its own commit markers unless given shared ones."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        markers: Markers | Draft | None = None,
        initial_version: Version = Version(),
    ):
        self.spark = spark
        self.location = Location(spark, location).qualified()
        self.name = self.location.rpartition("/")[2]
        self.own_folders = _OWN_FOLDERS[self.location]
        self._markers = markers or Markers(spark, location)
        self._blank = initial_version

    def current(self) -> Version:
        return self._markers.latest().get(self.name, self._blank)

    def exists(self) -> bool:
        return self.current().number > 0

    def commit(self, version: Version) -> None:
        self._markers.commit({self.name: version})

    def declare(
        self, schema: StructType, partitioning: TimePartitioning | None = None
    ) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            partitioning = partitioning or self._blank.periods
            self.commit(
                self._blank.next(
                    schema=schema.toNullable().jsonValue(), periods=partitioning
                )
            )
        return self

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._scan(version or self.current()).drop(PARTITION_COLUMN)

    def read_periods(
        self, periods: Collection[date], version: Version | None = None
    ) -> DataFrame:
        """Read the given partitions without opening files in any others."""
        df = self._scan(version or self.current())
        return df.filter(col(PARTITION_COLUMN).isin(date_literals(periods))).drop(
            PARTITION_COLUMN
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows in `df` would be written to."""
        return self.read_periods(self.periods_of(df) if self.current().folders else [])

    def read_days(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read rows whose partition timestamp is in an inclusive date range (bounds optional)."""
        version = self.current()
        df = version.periods.within(self._scan(version), start_date, end_date)
        if start_date:
            df = df.filter(
                col(PARTITION_COLUMN) >= version.periods.start(f"'{start_date}'")
            )
        return (
            df.filter(f"{PARTITION_COLUMN} <= DATE'{end_date}'") if end_date else df
        ).drop(PARTITION_COLUMN)

    def read_newest(self, count: int) -> DataFrame:
        """Read enough recent partitions to include the latest `count` rows."""
        version, num_partitions = self.current(), 1
        periods = {period_of(folder) for folder in version.folders}
        while None not in periods and num_partitions < len(periods):
            df = self.read_periods(sorted(periods)[-num_partitions:], version)
            if len(df.select().take(count)) == count:
                return df
            num_partitions *= 4
        return self.read(version)

    def periods_of(self, df: DataFrame) -> set[date]:
        periods_df = df.select(
            (self.current().periods or SINGLE_PARTITION).start()
        ).distinct()
        return {row[0] for row in periods_df.collect()}

    def highest_id(self) -> int:
        """Return the ID high-water mark, or 0. Only external data requires a one-time scan."""
        version = self.current()
        if version.highest_id is None:
            self.commit(version := version.next(highest_id=self._highest_id(version)))
        return version.highest_id

    def clear(self) -> None:
        """Truncate the table, allowing IDs and receipts to be reused."""
        self.commit(self.current().next(folders=[], highest_id=0, receipts={}))

    def replace(self, df: DataFrame, receipt: Receipt | None = None) -> DataFrame:
        """Overwrite the table with `df` and read it back. `df` may be derived from this table."""
        version = self.current()
        if version.has(receipt):
            return self.read(version)
        version = version._replace(
            schema=df.schema.toNullable().jsonValue(), highest_id=0
        )
        return self.swap(version, version.folders, df, receipt)

    def append(
        self, df: DataFrame, receipt: Receipt | None = None, gather: bool = False
    ) -> DataFrame:
        """Append `df` and return the appended rows, read back from storage.

        Set `gather` if the rows span many partitions: it adds a shuffle so that each task does not
        write a file to every partition.
        """
        version = self.current()
        if version.schema is None:
            return self.replace(df, receipt)
        if version.has(receipt):
            return self.read(version._replace(folders=[]))
        return self.swap(version, [], df, receipt, gather)

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        removed: DataFrame | None = None,
        receipt: Receipt | None = None,
    ) -> DataFrame:
        """Upsert rows by a unique key and return them. An empty change set writes no table data.

        The existing rows in `removed` are deleted first. Keys are matched only within the input
        rows' partitions, so to move a key to another partition, pass its existing row in `removed`.
        External data is migrated to the table's own partitions in the same write.
        """
        version = self.declare(df.schema).current()
        if version.has(receipt):
            return self.read(version._replace(folders=[]))
        partition_col = (
            (version.periods or SINGLE_PARTITION).start().alias(PARTITION_COLUMN)
        )
        df = self._fitted(version, df)
        changes_df = df.select("*", partition_col, lit(True).alias("_stays"))
        if removed is not None:
            changes_df = changes_df.unionByName(
                removed.select(*key_cols, partition_col), allowMissingColumns=True
            )
        changes_df, metrics = write_with_metrics(
            changes_df, materialize, touched=collect_set(PARTITION_COLUMN)
        )
        df = changes_df.filter("_stays").select(df.columns)
        affected_periods = set(metrics["touched"])
        if affected_periods:
            old_folders = [
                folder
                for folder in version.folders
                if period_of(folder) in {None, *affected_periods}
            ]
            existing_df = self._rewritten_with(affected_periods, version)
            unchanged_df = join_null_safe(
                existing_df, changes_df.select(*key_cols), key_cols, "left_anti"
            )
            self.swap(
                version, old_folders, unchanged_df.union(df), receipt, gather=True
            )
        elif receipt:
            self.commit(version.next(receipt))
        return df

    def remove(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Delete existing rows by a unique key."""
        self.upsert(df.filter("false"), key_cols, removed=df)

    def lay_out(self) -> None:
        """Migrate external data to the table's own partitions."""
        version = self.current()
        if external_folders := [
            f for f in version.folders if version.periods and not period_of(f)
        ]:
            df = self.read(version._replace(folders=external_folders))
            # This write observes every ID that may be missing from the high-water mark.
            base_version = version._replace(highest_id=version.highest_id or 0)
            self.swap(base_version, external_folders, df, gather=True)

    def swap(
        self,
        version: Version,
        old_folders: Collection[str],
        df: DataFrame,
        receipt: Receipt | None = None,
        gather: bool = False,
    ) -> DataFrame:
        """Write `df`, commit it in place of `old_folders`, and read the written rows back."""
        df, max_id = self._fitted(version, df), version.highest_id
        partition_cols = [PARTITION_COLUMN] if version.periods else []
        if partition_cols:
            df = df.withColumn(PARTITION_COLUMN, version.periods.start())
        if gather:
            df = df.hint("rebalance", *partition_cols)

        def write(df: DataFrame) -> list[str]:
            folder = OwnFolder(self.spark, self.location, prefix="write=rows")
            self.own_folders[folder] = None
            df.write.partitionBy(*partition_cols).parquet(folder.path)
            written_folders = folder.subfolders() if partition_cols else [folder]
            self.own_folders |= dict.fromkeys(written_folders)
            return sorted(f.path for f in written_folders)

        if version.id_column:
            new_folders, metrics = write_with_metrics(
                df, write, highest=f"nvl(max({version.id_column}), 0)"
            )
            max_id = max(self._highest_id(version), metrics["highest"])
        else:
            new_folders = write(df)
        retained_folders = sorted(set(version.folders) - set(old_folders))
        self.commit(
            version.next(
                receipt, folders=retained_folders + new_folders, highest_id=max_id
            )
        )
        return self.read(version._replace(folders=new_folders))

    def _rewritten_with(self, periods: Collection[date], version: Version) -> DataFrame:
        """Read the given partitions along with all unpartitioned rows."""
        unpartitioned = version._replace(
            folders=[f for f in version.folders if not period_of(f)]
        )
        partitioned = version._replace(
            folders=[f for f in version.folders if period_of(f)]
        )
        df = self.read_periods(periods, partitioned)
        return df.union(self.read(unpartitioned)) if unpartitioned.folders else df

    def _highest_id(self, version: Version) -> int:
        if version.highest_id is not None:
            return version.highest_id
        return (
            self.read(version)
            .selectExpr(f"greatest(max({version.id_column}), 0)")
            .first()[0]
        )

    def _fitted(self, version: Version, df: DataFrame) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        actual_types = dict(df.dtypes)
        if invalid_cols := [
            f.name
            for f in schema
            if actual_types.get(f.name) != f.dataType.simpleString()
        ]:
            raise ValueError(
                f"columns {invalid_cols} are missing or mistyped for {self.location}"
            )
        return df.selectExpr(*_quote_identifiers(schema.names))

    def _scan(self, version: Version) -> DataFrame:
        """Read a version with its partition column. A cloned table can span multiple base paths."""
        if version.schema is None:
            raise FileNotFoundError(f"no table at {self.location}")
        schema = StructType.fromJson(version.schema)
        folders_by_root = defaultdict(list)
        for folder in version.folders:
            match = _PARTITION_PATH_PATTERN.fullmatch(folder)
            folders_by_root[match and match["root"]].append(folder)

        def scan(root: str | None, folders: list[str]) -> DataFrame:
            if root:
                reader = self.spark.read.schema(
                    StructType(list(schema)).add(PARTITION_COLUMN, "date")
                )
                return reader.option("basePath", root).parquet(*folders).drop("write")
            reader = self.spark.read.schema(schema)
            df = (
                reader.parquet(*folders) if folders else empty_table(self.spark, schema)
            )
            partition_col = (version.periods or SINGLE_PARTITION).start()
            return df.selectExpr(*_quote_identifiers(schema.names)).withColumn(
                PARTITION_COLUMN, partition_col
            )

        return reduce(
            DataFrame.union,
            [scan(*group) for group in (folders_by_root or {None: []}).items()],
        )


def _quote_identifiers(names: Sequence[str]) -> list[str]:
    return [f"`{name}`" for name in names]
