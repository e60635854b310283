"""Every report that has a plain-SQL statement beside it equals that SQL on DuckDB."""

from __future__ import annotations

import importlib
from importlib import resources

import pytest

from clasp.plans import sql_statement
from tests.oracle import assert_same_rows

MODULES = ["classification", "corpus", "corpus_reports", "history", "inbox", "submissions", "jobs", "uploads", "model_quality"]


def _reports():
    sql_names = {p.name[:-4] for p in resources.files("clasp.plans").iterdir() if p.name.endswith(".sql")}
    found = {}
    for mod in MODULES:
        module = importlib.import_module(f"clasp.plans.{mod}")
        for name in sql_names:
            if callable(getattr(module, name, None)) and getattr(module, name).__module__ == module.__name__:
                found[name] = getattr(module, name)
    assert set(found) == sql_names, sql_names - set(found)
    return sorted(found.items())


REPORTS = _reports()


@pytest.mark.parametrize("name,fn", REPORTS, ids=[n for n, _ in REPORTS])
def test_report_equals_sql_small(spark, small_dir, name, fn):
    assert_same_rows(fn(spark, small_dir), sql_statement(name), small_dir)


@pytest.mark.parametrize("name,fn", REPORTS, ids=[n for n, _ in REPORTS])
def test_report_equals_sql_odd(spark, odd_dir, name, fn):
    assert_same_rows(fn(spark, odd_dir), sql_statement(name), odd_dir)
