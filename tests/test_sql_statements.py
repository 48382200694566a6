"""Test that every query with a DuckDB reference statement returns the same results as that statement."""

import importlib
import pkgutil

import pytest

from hangarlake import plans
from tests.comparison import assert_matches_sql

PLAN_MODULES = [
    importlib.import_module(f"{plans.__name__}.{module_info.name}")
    for module_info in pkgutil.iter_modules(plans.__path__)
]
QUERY_SQL_PAIRS = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        statement,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in PLAN_MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.mark.parametrize("lake", ["sample_lake", "odd_lake", "empty_lake"])
@pytest.mark.parametrize("query, statement", QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(spark, request, lake, query, statement):
    data_dir = request.getfixturevalue(lake)
    assert_matches_sql(query(spark, data_dir), statement, data_dir)
