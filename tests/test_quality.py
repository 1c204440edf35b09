"""Checks, staging extracts and audit views against the reference SQL."""

from __future__ import annotations

import pytest

from starloom import jobs
from starloom.plans.quality_sql import QUALITY_SQL

from .compare import compare_with_sql
from .conftest import duck


@pytest.mark.parametrize("name", sorted(QUALITY_SQL))
def test_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    compare_with_sql(df, duck(sf001), QUALITY_SQL[name])


@pytest.mark.parametrize("name", sorted(QUALITY_SQL))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    compare_with_sql(df, duck(odd_dir), QUALITY_SQL[name])
