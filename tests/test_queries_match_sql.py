"""Check that each query with a reference SQL statement matches it on realistic, edge-case and empty tables."""

import importlib
import pkgutil

import pytest

from tests.awkward_tables import write_edge_case_tables, write_tables
from tests.helpers import assert_same_rows, collect_dicts, run_sql
from tillsight import queries


def _discover_sql_queries():
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("inputs_sql"):
            statements = vars(importlib.import_module(module.name))
            functions = vars(importlib.import_module(module.name.removesuffix("_sql")))
            for name, function in functions.items():
                is_defined_in_module = (
                    getattr(function, "__module__", None) == functions["__name__"]
                )
                if (
                    is_defined_in_module
                    and not name.startswith("_")
                    and name.upper() in statements
                ):
                    yield pytest.param(function, statements[name.upper()], id=name)


SQL_QUERIES = list(_discover_sql_queries())


@pytest.fixture(scope="module")
def awkward_data(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def empty_data(spark, tmp_path_factory):
    center = {
        "center_id": 1,
        "k": 4,
        "segment": 0,
        "z_recency": 0,
        "z_frequency": 0,
        "z_monetary": 0,
    }
    return write_tables(tmp_path_factory.mktemp("empty"), {"start_centers": [center]})


@pytest.mark.parametrize(("query", "sql"), SQL_QUERIES)
def test_matches_sql_on_realistic_tables(spark, data, query, sql):
    expected = run_sql(data, sql)
    assert expected
    assert_same_rows(collect_dicts(query(spark, data)), expected)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("query", "sql"), SQL_QUERIES)
def test_matches_sql_on_edge_case_tables(spark, awkward_data, query, sql):
    assert_same_rows(
        collect_dicts(query(spark, awkward_data)), run_sql(awkward_data, sql)
    )


@pytest.mark.parametrize(("query", "sql"), SQL_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_data, query, sql):
    assert_same_rows(collect_dicts(query(spark, empty_data)), run_sql(empty_data, sql))
