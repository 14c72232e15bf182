"""Test every query that has an exact result against its SQL or pure Python reference."""

import re

import pytest

from roadlake.plans.definitions import get_duckdb_sql, discover_queries
from tests import brute_force, test_estimates
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()
STATEMENTS = {
    name: sql for name, query in QUERIES.items() if (sql := get_duckdb_sql(query))
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_reference(answers, name, data_dir):
    assert_same_rows(
        answers[name, data_dir].result(), run_sql(STATEMENTS[name], data_dir)
    )


@pytest.mark.parametrize("name", brute_force.QUERIES)
def test_query_matches_python_reference(answers, name, data_dir):
    assert_same_rows(
        answers[name, data_dir].result(), brute_force.QUERIES[name](data_dir)
    )


def test_every_query_has_a_reference_or_check():
    assert set(QUERIES) == {*STATEMENTS, *brute_force.QUERIES, *test_estimates.CHECKS}
