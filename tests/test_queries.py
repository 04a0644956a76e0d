"""Check each query's results against its reference SQL, where available."""

import re

import pytest

from skyledger.catalog import all_queries
from skyledger.sql import get_query_sql
from tests.compare import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_query_sql(query)
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    query = QUERIES_WITH_SQL[name]
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert_matches_sql(result, get_query_sql(query), data_dir)
