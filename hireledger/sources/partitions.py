"""Time-based table partitioning."""

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Holds the start date of each row's period.
PARTITION_COLUMN = "period"
# Ordered from finest to coarsest. "all" puts every row in a single partition.
GRAINS = ("day", "week", "month", "year", "all")

_FIRST_DAY = "DATE'0001-01-01'"
_LAST_DAY = "DATE'9999-12-31'"


class TimePartitioning(NamedTuple):
    """Partitioning by the day, week (starting Monday), month or year of SQL expression `time`."""

    time: str
    grain: str = "week"

    def start(self, time_expr: str | None = None) -> Column:
        """Return the partition date of a row or `time_expr`. Nulls map to 0001-01-01."""
        day = f"least(greatest(DATE({time_expr or self.time}), {_FIRST_DAY}), {_LAST_DAY})"
        special_cases = {"day": day, "all": _FIRST_DAY}
        return expr(special_cases.get(self.grain, f"trunc({day}, '{self.grain}')"))

    def within(
        self, df: DataFrame, start_date: date | None, end_date: date | None
    ) -> DataFrame:
        """Filter rows to an inclusive date range. Either bound may be None."""
        if start_date:
            df = df.filter(f"DATE({self.time}) >= DATE'{start_date}'")
        return df.filter(f"DATE({self.time}) <= DATE'{end_date}'") if end_date else df


SINGLE_PARTITION = TimePartitioning("NULL", "all")


def date_literals(dates: Iterable[date]) -> list[Column]:
    """Convert dates to literal columns. PySpark's own conversion fails before the year 1000."""
    return [expr(f"DATE'{day}'") for day in dates]
