"""Test that every query with a DuckDB reference statement returns the same rows as that statement."""

import inspect

import pytest

from tests.support import assert_matches_sql
from tillwatch.plans.catalog import QUERY_MODULES, discover_queries

QUERIES = discover_queries()
STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in QUERY_MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}


def test_every_query_has_standard_signature_and_docstring():
    for query in QUERIES.values():
        assert list(inspect.signature(query).parameters) == ["spark", "data_dir"]
        assert query.__doc__


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)
