"""Helpers for running streaming queries that commit their micro-batches to tables."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery

from hireledger.plans.compaction import vacuum_own_folders, compact_small_files
from hireledger.session import is_local
from hireledger.sources.files import Location
from hireledger.sources.markers import Receipt, Version
from hireledger.sources.partitions import TimePartitioning
from hireledger.sources.scratch import short_lived_scratch
from hireledger.sources.store import Store
from hireledger.sources.table import Table, period_of

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Keep state in RocksDB on the executors' disks, and upload only a changelog for each batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted file system, the default checkpoint manager spawns several processes per rename.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_QUERY_START_LOCK = threading.Lock()

# Compact a partition's small files whenever a batch brings its folder count to a multiple of this.
_COMPACTION_INTERVAL = 16
# How long files replaced by a running stream are retained for in-flight readers.
READER_GRACE_SECONDS = 3600


def start_stream(
    stream_df: DataFrame,
    store: Store,
    table_names: Sequence[str],
    commit_batch: Callable[[DataFrame, Receipt], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `commit_batch`.

    The callback also gets a receipt for its writes. `table_names` lists the store tables it writes,
    primary table first. With a trigger interval in `every`, such as "1 minute", the query keeps
    running. Otherwise it processes the available input and stops.
    """
    spark = stream_df.sparkSession
    primary_name = table_names[0]
    checkpoint = Location(spark, f"{store.location}/_checkpoints/{primary_name}")
    if not checkpoint.exists() and store.table(primary_name).current().folders:
        raise FileNotFoundError(
            f"{primary_name} has rows, but no checkpoint tells which input they cover"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_versions = {
            table: table.current() for table in map(store.table, table_names)
        }
        with short_lived_scratch():
            commit_batch(batch_df, Receipt(primary_name, batch_id))
        for table, version in previous_versions.items():
            _run_table_maintenance(table, version)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint.qualified())
        .foreachBatch(process_batch)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    settings = dict(_STATE_SETTINGS)
    if checkpoint.qualified().startswith("file:"):
        settings |= _MOUNTED_FOLDER_SETTINGS
    if is_local(spark):
        # AQE cannot coalesce state partitions, and the default of 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK, _temporary_conf_defaults(spark, settings):
        return writer.start()


def _run_table_maintenance(table: Table, previous_version: Version) -> None:
    folders = table.current().folders
    folder_counts = Counter(map(period_of, folders))
    written_periods = {
        period_of(folder) for folder in set(folders) - set(previous_version.folders)
    }
    compact_small_files(
        table,
        [
            period
            for period in written_periods
            if folder_counts[period] % _COMPACTION_INTERVAL == 0
        ],
    )
    vacuum_own_folders(table, READER_GRACE_SECONDS)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily set any unset configs. A query keeps them, as it clones the session on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def periods_seen(partitioning: TimePartitioning, time_expr: str) -> Column:
    """Return an aggregate that tracks, in a key's state, every partition that may hold its row.

    `time_expr` computes the table's partition timestamp from an input row.
    """
    return collect_set(partitioning.start(time_expr)).alias("periods_seen")


def upsert_changes(
    table: Table,
    changes_df: DataFrame,
    key_columns: Sequence[str],
    condition: str = "true",
) -> None:
    """Upsert the materialized changes that match `condition` and delete the other changed keys.

    An update may move a key to another partition. Only the partitions in `periods_seen` are scanned
    for existing rows, and only those that lose or gain a row are rewritten.
    """
    existing_df = None
    if table.current().folders:
        periods = changes_df.selectExpr("explode(periods_seen)").distinct().collect()
        existing_df = table.read_periods([row[0] for row in periods]).join(
            changes_df, key_columns, "left_semi"
        )
    table.upsert(changes_df.filter(condition), key_columns, removed=existing_df)


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger, even when no new file has arrived. Adds no rows."""
    reader = stream_df.sparkSession.readStream.format("rate-micro-batch")
    heartbeat_df = reader.options(rowsPerBatch=1, numPartitions=1).load()
    return stream_df.unionByName(
        heartbeat_df.filter("value < 0").select(), allowMissingColumns=True
    )


def deduplicate_messages(batch_df: DataFrame, *history_tables: Table) -> DataFrame:
    """Deduplicate a batch and drop messages whose ID is already in any of `history_tables`.

    A redelivery has the same `received_at` as the original, and the tables are partitioned by its
    week. Deduplication is therefore exact for any delay, without state or scanning other weeks.
    """
    messages_df = batch_df.distinct()
    for table in history_tables:
        messages_df = messages_df.join(
            table.read_near(batch_df), "message_id", "left_anti"
        )
    return messages_df
