"""Tests that every query with a reference SQL statement returns exactly the same rows."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from ridgepole import queries
from ridgepole.operators import joins
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_LOOKUPS = {
    "clean_house_sales",
    "read_listing_files",
    "model_agreement",
    "level_price_impact",
}


def discover_sql_queries():
    for module in pkgutil.iter_modules(queries.__path__, "ridgepole.queries."):
        if module.name.endswith("_sql"):
            statements = vars(importlib.import_module(module.name))
            functions = vars(importlib.import_module(module.name.removesuffix("_sql")))
            for name, function in functions.items():
                if (
                    callable(function)
                    and not name.startswith("_")
                    and name.upper() in statements
                ):
                    yield pytest.param(function, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "statement"), list(discover_sql_queries()))
def test_query_matches_reference_sql(spark, awkward_dir, query, statement):
    assert_same_rows(
        query(spark, awkward_dir).toArrow(), run_sql(statement, awkward_dir)
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [case for case in discover_sql_queries() if case.id in QUERIES_WITH_LOOKUPS],
)
def test_query_matches_reference_sql_when_lookups_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    assert_same_rows(
        query(spark, awkward_dir).toArrow(), run_sql(statement, awkward_dir)
    )
