"""Batch and streaming readers for the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hireledger.sources.csv import read_csv
from hireledger.sources.dictionary import default_dictionary
from hireledger.sources.files import Location
from hireledger.sources.schemas import SCHEMAS
from hireledger.sources.store import LAYOUTS, Store


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a store table, falling back to a `<name>.parquet` or `<name>.csv` file or directory."""
    return read_tables(spark, data_dir, name)[0]


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables. Store tables are read from one consistent snapshot."""
    store = Store(spark, data_dir).pinned()
    folder = Location(spark, data_dir)

    def read(name: str) -> DataFrame:
        if (table := store.table(name)).exists():
            return table.read()
        if not folder.holds(f"{name}.parquet") and folder.holds(f"{name}.csv"):
            return read_csv(spark, f"{data_dir}/{name}.csv", SCHEMAS[name])
        return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")

    return [read(name) for name in names]


def read_days(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Read rows added to a core table in an inclusive date range, pruning store partitions."""
    if (table := Store(spark, data_dir).table(name)).exists():
        return table.read_days(start_date, end_date)
    return LAYOUTS[name].periods.within(
        read_table(spark, data_dir, name), start_date, end_date
    )


def read_newest(spark: SparkSession, data_dir: str, name: str, count: int) -> DataFrame:
    """Read at least the latest `count` rows of a core table, pruning older store partitions."""
    if (table := Store(spark, data_dir).table(name)).exists():
        return table.read_newest(count)
    return read_table(spark, data_dir, name)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hiring_events")


def read_events_and_candidates(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "hiring_events", "candidates")


def read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the metric dictionary from `data_dir`, falling back to the built-in default."""
    folder = Location(spark, data_dir)
    name = "metric_dictionary"
    if any(folder.holds(name + suffix) for suffix in ("", ".parquet", ".csv")):
        return read_table(spark, data_dir, name)
    return default_dictionary(spark)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that land in `<name>.parquet`.

    Without `files_per_batch`, each micro-batch reads up to 1 GiB per core, so a backlog is
    processed and committed incrementally. Store tables are rejected because their files can be
    rewritten. Missing tables are rejected too: either case would look like an idle source.
    """
    if Store(spark, data_dir).table(name).exists():
        raise ValueError(
            f"{data_dir} is a store; a stream follows the folder in which files land"
        )
    if not Location(spark, data_dir).holds(f"{name}.parquet"):
        raise FileNotFoundError(f"no table at {data_dir}/{name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", spark.sparkContext.defaultParallelism * 2**30
        )
    # Use a glob so the path can match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
