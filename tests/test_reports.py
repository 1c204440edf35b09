"""Reports against the reference SQL over the same raw tables."""

from __future__ import annotations

import pytest

from starloom import jobs
from starloom.plans.reports_sql import REPORT_SQL

from .compare import compare_with_sql
from .conftest import duck

ORDERED = {
    "revenue_by_category", "category_revenue_quantity", "monthly_category_revenue",
    "buyer_type_distribution", "revenue_by_channel", "revenue_by_promotion", "top_products",
    "monthly_sales_for_year", "promotions_by_orders",
}


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    compare_with_sql(df, duck(sf001), REPORT_SQL[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", ["category_revenue_quantity", "customer_behavior", "product_revenue_vs_quantity",
                                  "customer_revenue_concentration", "promotion_lift", "category_growth",
                                  "dim_customer", "dim_date", "customer_cohorts", "promotion_cost",
                                  "best_sellers_by_channel"])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    compare_with_sql(df, duck(odd_dir), REPORT_SQL[name], ordered=name in ORDERED)
