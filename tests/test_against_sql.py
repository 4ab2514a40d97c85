"""Check that every job with an exact result matches its equivalent DuckDB SQL and uses scalable query plans."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from duewatch.jobs import JOBS, get_equivalent_sql
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    sample_dir,
    written_plans,
)


@pytest.fixture(scope="module")
def cases(spark, strained_spark, awkward_dir, empty_dir):
    """Map each case to its session and data directory. The edge-case tables run with the plans used at scale."""
    return {
        "sample": (spark, sample_dir("sf0.01")),
        "awkward": (strained_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(
    scope="module",
    params=[name for name, job in JOBS.items() if get_equivalent_sql(job)],
)
def comparisons(request, cases):
    """Compare a job with its SQL and return a completed future per case, plus all physical plans.

    The cases run concurrently to save time.
    """
    job = JOBS[request.param]

    def compare_with_sql(case):
        session, data_dir = cases[case]
        job_kwargs = (
            {"table_name": f"{case}_case.files"}
            if "table_name" in inspect.signature(job).parameters
            else {}
        )
        result_df = job(session, data_dir, **job_kwargs)
        plans.append(get_physical_plan(result_df))
        assert_matches_sql(result_df, job, data_dir)

    with written_plans() as plans, ThreadPoolExecutor() as pool:
        return {case: pool.submit(compare_with_sql, case) for case in cases}, plans


@pytest.mark.parametrize("case", ["sample", "awkward", "empty"])
def test_result_matches_equivalent_sql(comparisons, case):
    futures, _ = comparisons
    futures[case].result()


def test_plans_avoid_cross_joins_and_python_udfs(comparisons):
    _, plans = comparisons
    assert plans and all("Physical Plan" in plan for plan in plans)
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", "".join(plans))
