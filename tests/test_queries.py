"""Test each query against its reference SQL on sample, edge-case and empty tables."""

import importlib
import inspect
import pkgutil

import pytest

import edgeframe.queries
from edgeframe.queries.components import component_members
from tests.graphs import TOY_EDGES
from tests.helpers import assert_matches_sql, bag


def discover_queries():
    """Yield each query function with its ``<NAME>_SQL`` constant, or None if it has none."""
    for module_info in pkgutil.iter_modules(
        edgeframe.queries.__path__, "edgeframe.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_helper = name.startswith(("_", "load_")) or name.endswith("_sql")
            if function.__module__ == module_info.name and not is_helper:
                yield pytest.param(
                    function, getattr(module, f"{name.upper()}_SQL", None), id=name
                )


QUERIES = list(discover_queries())
WITH_SQL = [query for query in QUERIES if query.values[1]]


@pytest.mark.parametrize(("query", "sql"), WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, data_root, query, sql):
    data_dir = f"{data_root}/sf0.001"
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.slow
@pytest.mark.parametrize(("query", "sql"), WITH_SQL)
def test_query_matches_sql_on_edge_case_tables_with_tiny_limits(
    spark, odd_dir, tiny_limits, query, sql
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.slow
@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, query, sql):
    if sql:
        assert_matches_sql(query(spark, empty_dir), empty_dir, sql)
    else:
        assert not any(
            value for row in query(spark, empty_dir).collect() for value in row
        )


def test_component_members_from_literal_edges(spark):
    assert bag(component_members(spark, TOY_EDGES)) == bag(
        [(1, [2, 3, 4, 5]), (6, [7, 8])]
    )
