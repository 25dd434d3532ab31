"""Compare every job that has an exact result with its DuckDB reference query."""

import pytest

from tests.compare import assert_matches_sql, get_physical_plan
from tests.stated_results import REFERENCE_QUERIES


@pytest.mark.parametrize("tables", ["city", "awkward_city", "empty_city"])
@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_query(spark, request, job, tables):
    folder = request.getfixturevalue(tables)
    result = job(spark, folder)
    assert_matches_sql(result, REFERENCE_QUERIES[job], folder)
    plan = get_physical_plan(result)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
