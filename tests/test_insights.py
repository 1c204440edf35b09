"""Approximate aggregates within their stated error, the forecast against a
least-squares fit, and clusters against their own centres."""

from __future__ import annotations

import numpy as np

from starloom import jobs
from starloom.plans.reports_sql import with_staging

from .conftest import duck


def test_distinct_customers_within_five_percent(spark, sf001):
    est = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_customers_by_month(spark, sf001).collect()}
    exact = dict(((y, m), n) for y, m, n in duck(sf001).execute(with_staging(
        "SELECT calendar_year, calendar_month, count(DISTINCT customer_id) FROM sales GROUP BY ALL")).fetchall())
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    values = {}
    for t, v in duck(sf001).execute(with_staging("SELECT product_type, line_revenue FROM sales")).fetchall():
        values.setdefault(t, []).append(float(v))
    for r in jobs.approx_sale_value_quantiles(spark, sf001).collect():
        xs = sorted(values[r["product_type"]])
        n = len(xs)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in xs
            lo, hi = xs.index(got) + 1, n - xs[::-1].index(got)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_forecast_matches_least_squares(spark, sf001):
    monthly = jobs.monthly_category_revenue(spark, sf001).collect()
    forecast = {r["product_type"]: r for r in jobs.category_revenue_forecast(spark, sf001).collect()}
    by_type = {}
    for r in monthly:
        by_type.setdefault(r["product_type"], []).append((r["calendar_year"] * 12 + r["calendar_month"],
                                                          float(r["total_revenue"])))
    for t, pts in by_type.items():
        x = np.array([p[0] for p in pts], dtype=float)
        y = np.array([p[1] for p in pts])
        if len(pts) >= 2:
            slope, intercept = np.polyfit(x, y, 1)
            assert np.isclose(forecast[t]["forecast_revenue"], intercept + slope * (x.max() + 1), rtol=1e-6)
        assert forecast[t]["history_months"] == len(pts)


def test_clusters_cover_buying_customers(spark, sf001):
    clusters = jobs.customer_spend_clusters(spark, sf001).collect()
    behavior = jobs.customer_behavior(spark, sf001).collect()
    assert sorted(r["customer_id"] for r in clusters) == sorted(r["customer_id"] for r in behavior)
    ids = {r["cluster"] for r in clusters}
    assert ids <= set(range(4)) and len(ids) >= 2
    spend = {}
    for r in clusters:
        spend.setdefault(r["cluster"], []).append(float(r["total_spend"]))
    means = [np.mean(spend[c]) for c in sorted(spend)]
    assert means == sorted(means, reverse=True)
