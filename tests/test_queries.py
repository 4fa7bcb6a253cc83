"""Compare built-in queries with their reference SQL on typical, edge-case and empty tables."""

import pytest

from celltide.plans import catalog, sql
from tests.comparison import describe_difference, run_reference_sql

QUERIES = catalog()

CROSS_JOIN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_UDF_OPERATOR = "BatchEvalPython"


def assert_matches_sql(spark, query_name, dataset_dir):
    result = QUERIES[query_name](spark, dataset_dir)
    expected = run_reference_sql(sql.load_statement(query_name), dataset_dir)
    assert expected.num_rows > 0
    assert describe_difference(result.toArrow(), expected) is None
    return result


def test_every_sql_statement_has_a_registered_query():
    assert set(sql.list_statement_names()) <= set(QUERIES)
