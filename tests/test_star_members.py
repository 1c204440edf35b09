"""Queries whose surrogate ids are open: rows against the reference SQL,
ids exactly 1..N."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators.star import Staging
from starloom.plans.reports_sql import with_staging

from .compare import assert_same_rows
from .conftest import duck

VALID = with_staging("SELECT product_id, customer_id, quantity, price, time_stamp, channel, promo_code, "
                     "discount_percent FROM valid_sales")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def _ids_dense(values):
    assert sorted(values) == list(range(1, len(values) + 1))


def test_assign_sale_ids(spark, data_dir):
    rows = jobs.assign_sale_ids(spark, data_dir).collect()
    _ids_dense([r["sales_id"] for r in rows])
    assert_same_rows([tuple(r)[1:] for r in rows], duck(data_dir).execute(VALID).fetchall())


def test_fact_sales_resolves_to_valid_sales(spark, data_dir):
    star_rows = jobs.fact_sales(spark, data_dir)
    channels = {r["channel_id"]: r["channel_name"] for r in jobs.dim_channel(spark, data_dir).collect()}
    promos = {r["promo_id"]: (r["promo_code"], r["discount_percent"])
              for r in jobs.dim_promotion(spark, data_dir).collect()}
    _ids_dense(list(channels))
    _ids_dense(list(promos))
    rows = star_rows.collect()
    _ids_dense([r["sales_id"] for r in rows])
    resolved = [(r["product_id"], r["customer_id"], r["product_quantity"], r["product_price"],
                 r["date_id"], channels[r["channel_id"]], *promos[r["promo_id"]]) for r in rows]
    ref = duck(data_dir).execute(with_staging(
        "SELECT product_id, customer_id, quantity, price, "
        "CAST(year(time_stamp) * 10000 + month(time_stamp) * 100 + day(time_stamp) AS INTEGER), "
        "channel, promo_code, discount_percent FROM valid_sales")).fetchall()
    assert_same_rows(resolved, ref)


def test_load_staging_ids(spark, data_dir):
    rows = jobs.load_staging(spark, data_dir).collect()
    _ids_dense([r["id"] for r in rows])
    ref = duck(data_dir).execute(with_staging("SELECT * FROM staged_sales")).fetchall()
    assert_same_rows([tuple(r)[1:] for r in rows], ref)


@pytest.mark.parametrize("shared", [False, True])
def test_sales_of_known_customers_are_dealt_evenly(spark, shared):
    sales = spark.range(4000).selectExpr(
        "id % 3 AS product_id", "if(id % 2 = 0, 7, id % 200) AS customer_id", "1 AS quantity", "CAST(5 AS decimal(10,2)) AS price",
        "timestamp_ntz '2024-05-01' + make_interval(0, 0, 0, 0, 0, id % 900) AS time_stamp", "'Online' AS channel", "'None' AS promo_code",
        "CAST(0 AS decimal(5,2)) AS discount_percent")
    customers = spark.range(150).selectExpr("id AS customer_id", "'Consumer' AS segment")
    catalog = spark.range(2).selectExpr("id AS product_id", "'Model' AS product_model", "'phones' AS product_type")
    staging = Staging(sales, customers, catalog)
    found = staging.of_known_customers(staging.sales_of_known_products(), F.xxhash64("time_stamp") if shared else None)
    assert found.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_same_rows(found.collect(), [r for r in sales.collect() if r.product_id < 2 and r.customer_id < 150])
