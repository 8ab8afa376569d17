"""Build small test tables from dictionaries. Omitted columns default to null."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hireledger.domain import MILESTONES
from hireledger.sources.schemas import SCHEMAS


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def application(
    event_id: int, candidate_id: str, applied_at: str, *hours: float | None, **overrides
) -> dict:
    """Build an application row whose later milestones are offset from `applied_at` by `hours`."""
    start = datetime.fromisoformat(applied_at)
    times = [
        None if offset is None else start + timedelta(hours=offset)
        for offset in (0, *hours)
    ]
    keys = {"event_id": event_id, "candidate_id": candidate_id, "job_id": "JOB-1"}
    return keys | dict(zip(MILESTONES, times)) | overrides


def make_candidate(candidate_id: str, **overrides) -> dict:
    return {
        "candidate_id": candidate_id,
        "name": f"Person {candidate_id}",
        "email": f"{candidate_id}@mail.example",
        "job_id": "JOB-1",
        "job_title": "Analyst",
        "department": "Data",
    } | overrides
