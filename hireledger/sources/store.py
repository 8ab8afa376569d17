"""The store: four core tables and the side tables that jobs maintain alongside them.

The core tables share the store's commit markers, so a job can update several of them atomically
and a reader can load them from a consistent snapshot.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from hireledger.sources.files import Location
from hireledger.sources.markers import Draft, Markers, Version
from hireledger.sources.partitions import TimePartitioning
from hireledger.sources.schemas import SCHEMAS
from hireledger.sources.scratch import scratch_folder
from hireledger.sources.table import Table

# Each table is partitioned by an immutable ingestion timestamp. Loads append to the latest
# partition, and updates, which mostly affect recent applications, rewrite only a few partitions.
LAYOUTS = {
    "candidates": Version(periods=TimePartitioning("created_at", "week")),
    "hiring_events": Version(
        periods=TimePartitioning("created_at", "week"), id_column="event_id"
    ),
    "verification_log": Version(
        periods=TimePartitioning("verified_at", "day"), id_column="log_id"
    ),
    "metric_snapshots": Version(periods=TimePartitioning("snapshot_time", "year")),
}
STORE_TABLES = tuple(LAYOUTS)

# These tables track operations on the core tables, so they must be updated in the same commit.
AUXILIARY_LAYOUTS = {
    "removed_applications": Version(),
    "label_changes": Version(periods=TimePartitioning("changed_at", "month")),
    "covered_seals": Version(),
    "load_audits": Version(),
}


class Store:
    """A collection of tables under one root location."""

    def __init__(self, spark: SparkSession, location: str, draft: Draft | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self._markers = draft or Markers(spark, self.location)

    @classmethod
    def copy_of(
        cls,
        spark: SparkSession,
        data_dir: str,
        names: Iterable[str] = STORE_TABLES,
        location: str | None = None,
    ) -> "Store":
        """Shallow-clone the named tables of `data_dir` to a new store, by default in scratch space.

        No data is copied: the clone references the source folders and writes its changes elsewhere.
        """
        store = cls(spark, location or scratch_folder(spark, "store"))
        source_store = cls(spark, data_dir).pinned()
        with store.transaction() as txn:
            for name in names:
                source, target = source_store.table(name), txn.table(name)
                if target.exists():
                    raise FileExistsError(f"{target.location} already holds a table")
                if source.exists():
                    target.commit(source.current()._replace(number=1))
                else:
                    _register_external_parquet(target, f"{data_dir}/{name}.parquet")
        return store

    @property
    def candidates(self) -> Table:
        return self.table("candidates")

    @property
    def events(self) -> Table:
        return self.table("hiring_events")

    @property
    def log(self) -> Table:
        return self.table("verification_log")

    @property
    def snapshots(self) -> Table:
        return self.table("metric_snapshots")

    @property
    def removed_events(self) -> Table:
        return self.table("removed_applications")

    @property
    def label_changes(self) -> Table:
        return self.table("label_changes")

    @property
    def covered_seals(self) -> Table:
        return self.table("covered_seals")

    @property
    def load_audits(self) -> Table:
        return self.table("load_audits")

    def table(self, name: str) -> Table:
        location = f"{self.location}/{name}"
        layout = (LAYOUTS | AUXILIARY_LAYOUTS).get(name)
        if layout is None:
            return Table(self.spark, location)
        return Table(self.spark, location, self._markers, layout)

    def pinned(self) -> "Store":
        """Return a snapshot for reading, with the core tables pinned to their current versions."""
        return Store(self.spark, self.location, Draft(self._markers))

    def read(self, *names: str) -> list[DataFrame]:
        """Read multiple tables from a consistent snapshot, even during a concurrent commit."""
        snapshot = self.pinned()
        return [snapshot.table(name).read() for name in names]

    @contextmanager
    def transaction(self) -> Iterator["Store"]:
        """Yield a store whose changes to the core tables commit atomically when the block exits.

        The transaction reads its own writes, which are invisible to other readers until it commits.
        Writes to side tables with their own markers commit immediately.
        """
        draft = Draft(self._markers)
        yield Store(self.spark, self.location, draft)
        draft.finish()

    def initialise(self) -> "Store":
        """Create any missing core tables, leaving existing ones unchanged.

        A plain `<table>.parquet` at the store's location is registered as an existing table.
        """
        with self.transaction() as txn:
            for table in map(txn.table, STORE_TABLES):
                parquet_path = f"{table.location}.parquet"
                if not table.exists() and Location(self.spark, parquet_path).exists():
                    _register_external_parquet(table, parquet_path)
                table.declare(SCHEMAS[table.name])
        return self

    def add_missing(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows that are not already in the table and return the full table."""
        table = self.table(name)
        if not table.exists():
            return table.replace(df)
        table.append(df.subtract(table.read()))
        return table.read()

    def describe(self) -> DataFrame:
        """Return the column names, column types and row count of each core table."""

        def describe_table(name: str, df: DataFrame) -> DataFrame:
            return df.select(
                lit(name).alias("table_name"),
                lit(",".join(df.columns)).alias("column_names"),
                lit(",".join(data_type for _, data_type in df.dtypes)).alias(
                    "column_types"
                ),
                expr("count(*) AS row_count"),
            )

        return reduce(
            DataFrame.union, map(describe_table, STORE_TABLES, self.read(*STORE_TABLES))
        )


def _register_external_parquet(table: Table, path: str) -> None:
    """Initialize a table from external Parquet data without copying or modifying it."""
    source = Location(table.spark, path)
    schema = SCHEMAS[table.name].jsonValue()
    if not source.exists():
        raise FileNotFoundError(f"no table at {path}")
    table.commit(
        table.current().next(
            schema=schema, folders=[source.qualified()], highest_id=None
        )
    )
