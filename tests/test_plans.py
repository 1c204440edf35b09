"""Plan properties: results do not change with the session time zone or the
shuffle partition count, and report plans stay inside the JVM."""

from __future__ import annotations

import re

import pytest

from starloom import jobs
from starloom.plans.cube import revenue_cube

REPORTS = ["category_revenue_quantity", "monthly_category_revenue", "customer_behavior", "daily_channel_revenue",
           "product_revenue_vs_quantity", "customer_revenue_concentration", "weekday_weekend_revenue",
           "late_arrivals", "dim_date"]


@pytest.mark.parametrize("name", ["monthly_category_revenue", "daily_channel_revenue", "late_arrivals",
                                  "product_revenue_concentration", "dim_date"])
def test_same_answer_in_any_zone_and_partitioning(spark, sf0001, name):
    base = sorted(getattr(jobs, name)(spark, sf0001).collect())
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sorted(getattr(jobs, name)(spark, sf0001).collect()) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_no_python_evaluation(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_sales_scan_is_pruned_and_filtered(spark, sf0001):
    df = jobs.revenue_by_channel(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "sales_data.parquet" in line]
    assert scans and all("loaded_at" not in line for line in scans)
    assert any("PushedFilters: [IsNotNull(product_id)" in line for line in scans)


def test_cube_repeats_no_sale_for_each_level(spark, sf0001):
    plan = revenue_cube(jobs.enriched(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"keys=\[customer_id#", plan) and not re.search(r"keys=\[customer_id#[^\]]*level#", plan)
