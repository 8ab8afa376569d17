"""SparkSession setup with the configuration the jobs are tuned for."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins between applications and candidates rely on adaptive execution to split hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # When all partitions are this small, a hash join is faster than sort-merge on string IDs.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Skip the pre-write sort for tasks that write to only one or two partitions, as in a load.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # Jobs and micro-batches repeat the same plans. With a larger codegen cache and a class loader
    # shared by all sessions, their generated code is compiled only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("hireledger").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def add_package_to_workers(spark: SparkSession) -> None:
    """Make this package importable by local Python workers. On a cluster, use `--py-files`."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    if is_local(spark) and package_dir.is_dir():
        if package_dir.name not in {Path(path).name for path in sc.listFiles}:
            sc.addFile(str(package_dir), recursive=True)
