"""Streaming ingest and live revenue survive a stop and restart."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.operators import staging as stg
from starloom.operators import star as st
from starloom.plans import reports as rp
from starloom.streaming import sales_stream as ss

from .fixture import frames


def _land(df, feed, i):
    df.coalesce(1).write.mode("overwrite").parquet(f"{feed}/slice={i:03d}")


def test_ingest_and_category_revenue_across_a_restart(spark, scratch):
    sales, customers, docs = frames(spark)
    root = os.path.join(scratch, "stream-" + uuid.uuid4().hex[:8])
    feed = root + "/feed"
    rows = sales.orderBy("loaded_at", "time_stamp").collect()
    half = len(rows) // 2
    products = stg.product_dimension(stg.stage_catalog(docs))
    buyers = stg.stage_customers(customers)
    _land(spark.createDataFrame(rows[:half], S.RAW_SALES), feed, 0)
    ss.ingest(spark, feed + "/*", root + "/staged", root + "/quarantine", root + "/ck1").awaitTermination()
    ss.category_revenue(spark, feed + "/*", products, buyers, root + "/rev", root + "/ck2").awaitTermination()
    _land(spark.createDataFrame(rows[half:], S.RAW_SALES), feed, 1)
    # Restart both queries from their checkpoints.
    ss.ingest(spark, feed + "/*", root + "/staged", root + "/quarantine", root + "/ck1").awaitTermination()
    ss.category_revenue(spark, feed + "/*", products, buyers, root + "/rev", root + "/ck2").awaitTermination()
    staged = sorted(ss.read_staged(spark, root + "/staged").collect(), key=repr)
    expected = sorted(stg.stage_sales(sales, keep_loaded_at=True).collect(), key=repr)
    assert staged == expected
    live = sorted(ss.latest_revenue(spark, root + "/rev").collect())
    batch = sorted(rp.category_revenue_quantity(st.enriched_sales(st.Staging.from_raw(sales, customers, docs))).collect())
    assert live == batch


def test_hourly_windows_close_after_the_allowance(spark, scratch):
    sales, customers, docs = frames(spark)
    root = os.path.join(scratch, "hourly-" + uuid.uuid4().hex[:8])
    feed = root + "/feed"
    _land(sales.filter(F.col("time_stamp") < F.lit("2024-03-02").cast("timestamp_ntz")), feed, 0)
    _land(sales.filter(F.col("time_stamp") >= F.lit("2024-03-02").cast("timestamp_ntz")), feed, 1)
    products = stg.product_dimension(stg.stage_catalog(docs))
    buyers = stg.stage_customers(customers)
    ss.hourly_channel_revenue(spark, feed + "/*", products, buyers, root + "/out", root + "/ck").awaitTermination()
    out = spark.read.parquet(root + "/out")
    # Hours well before the last sale time are closed and written once.
    closed = out.filter(F.col("hour_end") <= F.lit("2024-03-02 11:00:00").cast("timestamp_ntz"))
    assert closed.groupBy("channel_name", "hour_start").count().filter("count > 1").count() == 0
    assert closed.filter(F.col("hour_start") == F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")).count() == 1
    # Revenue of a closed hour, which a sale landing later no longer changes.
    hour = closed.filter(F.col("hour_start") == F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")).select("channel_name", "total_revenue", "sales")
    assert [tuple(r) for r in hour.collect()] == [("In-Store", 1080, 2)]
    before = sorted(closed.drop("batch_id").collect())
    late = sales.filter(F.col("time_stamp") == F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    _land(late, feed, 2)
    ss.hourly_channel_revenue(spark, feed + "/*", products, buyers, root + "/out", root + "/ck").awaitTermination()
    after = spark.read.parquet(root + "/out").filter(F.col("hour_end") <= F.lit("2024-03-02 11:00:00").cast("timestamp_ntz"))
    assert sorted(after.drop("batch_id").collect()) == before


def test_only_a_missing_folder_counts_as_no_sales(spark, scratch):
    assert ss.read_staged(spark, os.path.join(scratch, "nowhere")).count() == 0
    other = os.path.join(scratch, "other-" + uuid.uuid4().hex[:8])
    spark.range(3).write.parquet(other)
    with pytest.raises(AnalysisException):
        ss.read_staged(spark, other).count()
