"""Helpers for inspecting a job's query plans and file access."""

import io
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date
from pathlib import Path
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter
from hireledger.sources.table import Table
from tests.settings import with_settings


def get_plan_text(df: DataFrame) -> str:
    settings = {"spark.sql.maxMetadataStringLength": "2000"}
    with with_settings(df.sparkSession, settings), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def plans_written() -> Iterator[list[str]]:
    """Capture the plan of every DataFrame written in the block. The list is populated on exit."""
    plans = []
    original_init = DataFrameWriter.__init__
    with mock.patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=original_init
    ) as spy:
        yield plans
    plans += [get_plan_text(call.args[1]) for call in spy.call_args_list]


def list_parquet_files(folders: Iterable[str]) -> list[Path]:
    return [
        file
        for path in folders
        for file in Path(path.removeprefix("file:")).glob("*.parquet")
    ]


@contextmanager
def unreadable(folders: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the Parquet files in `folders` so that reading one fails the test."""
    original_contents = {
        file: file.read_bytes() for file in list_parquet_files(folders)
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)
