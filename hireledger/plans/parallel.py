"""Helpers for running independent writes concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hireledger.sources.table import Table

Write = Callable[[], object]


def run_in_parallel(spark: SparkSession, tasks: Mapping[str, Write]) -> dict:
    """Run tasks concurrently, so that small jobs can use the cores left idle by large ones."""
    thread_target = inheritable_thread_target
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = {
            name: pool.submit(thread_target(spark)(task))
            for name, task in tasks.items()
        }
    return {name: future.result() for name, future in futures.items()}


def build_overwrite_tasks(
    output_dir: str, datasets: Mapping[str, DataFrame]
) -> dict[str, Write]:
    """Build one task per dataset that overwrites the table at `<output_dir>/<name>`."""
    return {
        name: partial(Table(df.sparkSession, f"{output_dir}/{name}").replace, df)
        for name, df in datasets.items()
    }
