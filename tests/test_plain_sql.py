"""Check each query that has reference SQL against the result of that SQL in DuckDB."""

from functools import partial

import pytest

from hireledger.plans.parallel import run_in_parallel
from hireledger.queries import all_queries, plain_sql
from tests.comparing import assert_same_rows, run_duckdb_query

QUERIES, SQL = all_queries(), plain_sql()

# Queries that switch to a skew-handling plan when a group is too large for one task.
QUERIES_WITH_SKEW_PLAN = [
    "application_listing",
    "candidate_identity_clusters",
    "clipped_tth_baseline",
    "dedupe_applications",
    "feed_lateness",
    "hire_rank_in_job",
    "job_scorecard",
    "kpi_rollup",
    "milestone_paths",
    "overlapping_applications",
    "signed_offer_roster",
    "slow_hire_bottlenecks",
    "stream_offer_signings",
    "tamper_windows",
    "vanished_seals",
    "verification_coverage",
    "verification_state_history",
]


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, sample, awkward, empty, name):
    def compare(data_dir):
        expected = run_duckdb_query(data_dir, SQL[name])
        assert (
            expected or data_dir == empty
        ), f"{data_dir} gives the query nothing to find"
        assert_same_rows(QUERIES[name](spark, data_dir), expected)

    run_in_parallel(
        spark, {folder: partial(compare, folder) for folder in (awkward, sample, empty)}
    )


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("name", QUERIES_WITH_SKEW_PLAN)
def test_skew_plan_matches_reference_sql(spark, awkward, name):
    assert_same_rows(
        QUERIES[name](spark, awkward), run_duckdb_query(awkward, SQL[name])
    )
