"""Compare each job that has a SQL equivalent with DuckDB, and check its executed plans for forbidden operators."""

import pytest

from tests.compare import assert_matches_sql
from wellcast.jobs import JOBS
from wellcast.plans.statements import load_job_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_job_sql(job)]
FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "MapInArrow",
    "MapInPandas",
)


def get_executed_plans(spark, after=None):
    """Return query and write physical plans by execution ID, for IDs above `after` or just the latest by default."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .reverseIterator()
    )
    plans = {}
    while executions.hasNext() and (after is not None or not plans):
        execution = executions.next()
        if after is not None and execution.executionId() <= after:
            break
        plans[execution.executionId()] = execution.physicalPlanDescription() or ""
    return plans


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["tiny", "awkward", "empty"])
def test_job_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    previous_plans = get_executed_plans(spark)
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, load_job_sql(JOBS[name]), data_dir)
    plans = get_executed_plans(spark, after=max(previous_plans, default=-1)).values()
    assert plans and not [
        operator
        for operator in FORBIDDEN_PLAN_OPERATORS
        for plan in plans
        if operator in plan
    ]
