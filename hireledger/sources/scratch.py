"""Materialize intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from hireledger.session import is_local
from hireledger.sources.files import OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Without this setting, persisted DataFrames keep every shuffle partition, however small.
_CACHED_PARTITIONING_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new path in the shared checkpoint directory, deleted on application exit."""
    folder = OwnFolder(spark, _get_checkpoint_dir(spark), prefix)
    folder.remove_at_exit()
    return folder.path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hireledger-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, on_executors: bool = False) -> DataFrame:
    """Evaluate a DataFrame once by writing it to Parquet on shared storage and reading it back.

    The result has no lineage, survives executor loss, and gives the planner accurate size
    statistics. It is available until the application or an enclosing `short_lived_scratch` exits.

    With `on_executors`, the first job that reads the DataFrame persists it to executor disks
    instead, like shuffle files. This is cheaper for wide rows, and lost partitions are recomputed.
    """
    if on_executors:
        return _persist(rows)
    spark = rows.sparkSession
    folder = OwnFolder(spark, _get_checkpoint_dir(spark))
    rows.write.parquet(folder.path)
    if (scope := _scope.get()) is None:
        folder.remove_at_exit()
    else:
        scope.callback(folder.remove)
    return spark.read.schema(rows.schema).parquet(folder.path)


def _persist(rows: DataFrame) -> DataFrame:
    conf = rows.sparkSession.conf
    previous_value = conf.get(_CACHED_PARTITIONING_SETTING)
    conf.set(_CACHED_PARTITIONING_SETTING, "true")
    try:
        rows.persist(StorageLevel.DISK_ONLY)
    finally:
        conf.set(_CACHED_PARTITIONING_SETTING, previous_value)
    if (scope := _scope.get()) is not None:
        scope.callback(rows.unpersist)
    return rows


def materialize_alone(build: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize the result of `build`, then clean up its intermediate results."""
    outer_context = copy_context()
    with short_lived_scratch():
        return outer_context.run(materialize, build(*args))


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Clean up data materialized in this scope on exit, so streams do not accumulate it."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
