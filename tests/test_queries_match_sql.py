"""Every query with reference SQL returns the same columns, types and rows as that SQL.

Query plans must also avoid Python UDFs, Cartesian products and nested loop joins.
"""

import re
from functools import partial
from pathlib import Path

import pytest

import feedlake
from feedlake.plans.catalog import named_queries, get_reference_sql
from feedlake.session import run_concurrently
from tests.comparing import assert_matches_sql, final_plan

QUERIES_WITH_SQL = [
    pytest.param(query, sql, id=name)
    for name, query in named_queries().items()
    if (sql := get_reference_sql(query))
]


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, sample_dir, awkward_dir, empty_dir, query, sql
):
    def check_query(data_dir):
        result = query(spark, data_dir)
        n_rows = assert_matches_sql(result, sql, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", final_plan(result)
        )
        return n_rows

    checks = [
        partial(check_query, data_dir)
        for data_dir in (sample_dir, awkward_dir, empty_dir)
    ]
    n_sample_rows, n_edge_case_rows, _ = run_concurrently(spark, checks)
    assert n_sample_rows > 0 and n_edge_case_rows > 0


def test_feed_queries_do_not_run_python_on_executors():
    """Scan the source code, since a final plan omits materialized intermediate steps."""
    python_api_pattern = re.compile(
        r"udt?f\(|(map|apply)In(Pandas|Arrow)|mapPartitions|\.rdd\.map"
    )
    modules = Path(feedlake.__file__).parent.rglob("*.py")
    feed_modules = [module for module in modules if module.parent.name != "llm"]
    assert [
        module.name
        for module in feed_modules
        if python_api_pattern.search(module.read_text())
    ] == []
