"""Predefined queries: functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` is either a directory of `<table>.parquet` tables or a store. Queries never modify it:
those that run a write job use their own copy in the shared checkpoint directory and read the result
back. To modify a real store, call the job in `hireledger.plans` or `hireledger.streaming`.

Queries expressible in plain SQL have a DuckDB SQL file of the same name next to their code. It is
an unoptimized reference implementation that documents the semantics and that tests compare against.
"""

import inspect
import pkgutil
from collections.abc import Callable
from datetime import date, datetime
from importlib import import_module, resources

from pyspark.sql import DataFrame

# The default reporting period. Every query that depends on it takes these as arguments.
FIRST_DAY = date(2024, 10, 1)
LAST_DAY = date(2025, 3, 31)
AS_OF = datetime(2025, 4, 1)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every query subpackage, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def plain_sql() -> dict[str, str]:
    """Read the reference SQL statements, keyed by query name."""
    subdirs = (entry for entry in resources.files(__name__).iterdir() if entry.is_dir())
    files = (
        file
        for subdir in subdirs
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    )
    return dict(
        sorted((f.name.removesuffix(".sql"), f.read_text("utf-8")) for f in files)
    )
