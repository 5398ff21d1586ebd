"""Test that every query with reference SQL returns the same rows as that SQL does in DuckDB."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re

import pytest

import clickloom.queries
from tests.support import (
    SINGLE_PARTITION_WINDOW_PATTERN,
    assert_matches_sql,
    physical_plan,
)


def _queries_with_sql():
    for module_info in pkgutil.iter_modules(
        clickloom.queries.__path__, "clickloom.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql and query.__module__ == module.__name__:
                yield pytest.param(query, sql, id=name)


pytestmark = pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))


def test_matches_sql_on_sample_tables(spark, small_dir, pinned_plans, query, sql):
    result = query(spark, small_dir)
    assert_matches_sql(result, small_dir, sql)
    for plan in (*pinned_plans, physical_plan(result)):
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
        assert not re.search(SINGLE_PARTITION_WINDOW_PATTERN, plan)


def test_matches_sql_on_edge_cases_without_broadcasts(
    spark, awkward_dir, as_if_large, pinned_plans, query, sql
):
    result = query(spark, awkward_dir)
    assert_matches_sql(result, awkward_dir, sql)
    assert not any(
        "Broadcast" in plan for plan in (*pinned_plans, physical_plan(result))
    )


def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), empty_dir, sql)
