"""Check that each job with reference SQL matches its results and has a scalable physical plan."""

import pytest

from forecourt.sources.tables import Table
from tests.support import (
    JOBS,
    assert_same_rows,
    physical_plan,
    get_reference_sql,
    run_sql,
)

CASES = [
    (name, dataset)
    for name in JOBS
    if get_reference_sql(name)
    for dataset in ("small", "awkward", "empty")
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df):
    plan = physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return df


@pytest.fixture(scope="module")
def checked_writes():
    """Check the plan of every table write, which is hidden when a job returns the written table."""
    original_stage = Table.stage
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Table, "stage", lambda table, df: original_stage(table, assert_scalable(df))
        )
        yield


@pytest.fixture(scope="module")
def comparisons(spark, checked_writes, side_by_side, small, awkward, empty):
    data_dirs = {"small": small, "awkward": awkward, "empty": empty}

    def compare(name, dataset):
        result_df = assert_scalable(JOBS[name](spark, data_dirs[dataset]))
        assert_same_rows(
            result_df, run_sql(data_dirs[dataset], get_reference_sql(name))
        )

    return side_by_side("test_job_matches_its_sql", compare)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_its_sql(comparisons, case):
    comparisons[case].result()
