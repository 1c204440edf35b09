"""Generators: models against a brute-force expansion, bands, shares and
independence from partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.operators import generate as gen
from starloom.operators.quality import PRICE_BANDS

SPECS = [
    (1, "watches", 1, "Tik 1", ["A", "B"], ["", " Plus"]),
    (2, "tablets", 2, "Pad", ["9"], ["", "  Mini"]),
    (2, "tablets", 1, "Slate", ["4", "5"], []),
    (4, "phones", 1, "Pad", ["X"], ["", " Air", " Pro"]),
    (3, "laptops", 1, "Book", ["13", "15"], [""]),
]


def _brute_force():
    out = []
    for cpos, cat, fpos, fam, versions, suffixes in sorted(SPECS, key=lambda r: (r[0], r[2])):
        for v in versions:
            for s in suffixes:
                out.append((cat, f"{fam} {v}{s}"))
    return [(1000 + i, model, cat) for i, (cat, model) in enumerate(out)]


def test_expand_models_matches_brute_force(spark):
    specs = spark.createDataFrame(SPECS, S.PRODUCT_SPECS)
    got = sorted(tuple(r) for r in gen.expand_product_models(specs).collect())
    assert got == _brute_force()


def test_catalog_prices_in_band_and_repeatable(spark):
    specs = spark.createDataFrame(SPECS, S.PRODUCT_SPECS)
    a = gen.generate_catalog(gen.expand_product_models(specs.repartition(1)), seed=3).collect()
    b = gen.generate_catalog(gen.expand_product_models(specs.repartition(5)), seed=3).collect()
    assert sorted(a) == sorted(b)
    for r in a:
        lo, hi = PRICE_BANDS[r["product_type"]]
        assert lo <= r["product_price"] <= hi and r["product_price"] == r["product_price"].to_integral()


def test_transaction_shares_and_prices(spark):
    catalog = spark.createDataFrame([(10, "A", "phones", Decimal("500.00")), (11, "B", "watches", Decimal("199.00")),
                                     (12, "C", "tablets", None)], S.STAGED_CATALOG)
    end = dt.datetime(2026, 1, 1)
    sales = gen.generate_transactions(spark, catalog, 60_000, 1000, end, seed=11)
    n = sales.count()
    assert n == 60_000
    shares = {r["promo_code"]: r["count"] / n for r in sales.groupBy("promo_code").count().collect()}
    assert abs(shares["None"] - 0.5) < 0.005
    for code in ("Holiday Sale", "Cyber Monday", "Black Friday"):
        assert abs(shares[code] - 1 / 6) < 0.005
    bad = sales.join(catalog.select("product_id", "product_price"), "product_id").filter(
        F.col("price") != F.round(F.col("product_price") * (100 - F.col("discount_percent")) / 100, 2))
    assert bad.count() == 0
    bounds = sales.agg(F.min("time_stamp"), F.max("time_stamp"), F.min("customer_id"), F.max("customer_id"),
                       F.min("quantity"), F.max("quantity")).first()
    assert bounds[0] >= dt.datetime(2024, 1, 1) and bounds[1] < end
    assert (bounds[2], bounds[3], bounds[4], bounds[5]) == (1, 1000, 1, 3)
    again = gen.generate_transactions(spark, catalog.repartition(3), 2_000, 1000, end, seed=11)
    first = gen.generate_transactions(spark, catalog, 2_000, 1000, end, seed=11)
    assert sorted(again.collect()) == sorted(first.collect())


def test_generated_customers(spark):
    a = gen.generate_customers(spark, 500, seed=5)
    rows = a.collect()
    assert [r["customer_id"] for r in sorted(rows)] == list(range(1, 501))
    assert all(r["first_name"].isalpha() and r["last_name"].isalpha() for r in rows)
    assert all(r["email"] == f"{r['first_name']}{r['last_name']}@example.com" for r in rows)
    assert {r["segment"] for r in rows} == {"Consumer", "Corporate", "Home Office"}
    assert sorted(rows) == sorted(gen.generate_customers(spark, 500, seed=5).repartition(4).collect())
