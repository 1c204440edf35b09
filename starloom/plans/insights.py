"""Operational and analytical insights beyond the fixed reports: landing
delays, approximate distinct counts and quantiles, customer clusters and a
revenue forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import sale_date, wall_micros
from starloom.session import written

LATE_AFTER_SECONDS = 86_400


def delay_seconds(loaded_at: str = "loaded_at", ts: str = "time_stamp") -> F.Column:
    """Whole seconds from sale to landing, rounded down (wall clock, no zone)."""
    micros = wall_micros(loaded_at) - wall_micros(ts)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def late_arrivals(raw_sales: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per sale day: rows, rows landing more than ``late_after`` seconds after
    the sale, and the longest delay."""
    d = raw_sales.filter(F.col("time_stamp").isNotNull()).select(
        sale_date("time_stamp").alias("sale_date"), delay_seconds().alias("_delay")
    )
    return d.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > late_after).alias("late_rows"),
        F.max("_delay").alias("max_delay_seconds"),
    )


def approx_distinct_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month; ``rsd``
    is the relative standard deviation of the estimate."""
    return sales.groupBy("calendar_year", "calendar_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_estimate")
    )


def approx_sale_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of sale-line revenue per product type.

    ``percentile_approx`` returns an observed value whose rank error is at most
    n / accuracy; the count is exact.
    """
    q = F.percentile_approx("line_revenue", [0.5, 0.9, 0.99], accuracy)
    return sales.groupBy("product_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "product_type", "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def spend_clusters(sales: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """k-means clusters of buying customers on standardised spend, sale lines
    and recency (Spark MLlib, iterating until the centres settle; ``max_iter`` is the first try).

    Output: customer_id, segment, total_spend, order_count, recency_days,
    cluster (0..k-1, ordered so cluster 0 has the highest mean spend).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    per_customer = written(sales.groupBy("customer_id", "segment").agg(
        F.sum("line_revenue").alias("total_spend"),
        F.count(F.lit(1)).alias("order_count"),
        F.max("date").alias("last_sale"),
    ), "customers")
    latest_day = per_customer.agg(F.max("last_sale")).first()[0]
    features = per_customer.select(
        "customer_id", "segment", "total_spend", "order_count",
        F.datediff(F.lit(latest_day), F.col("last_sale")).alias("recency_days"),
    )
    assembled = features.select(
        "*",
        F.col("total_spend").cast("double").alias("_spend"),
        F.col("order_count").cast("double").alias("_lines"),
        F.col("recency_days").cast("double").alias("_recency"),
    )
    prepared = Pipeline(stages=[
        VectorAssembler(inputCols=["_spend", "_lines", "_recency"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
    ]).fit(assembled).transform(assembled)
    while True:
        model = KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=max_iter).fit(prepared)
        if model.summary.numIter < max_iter:
            break
        max_iter *= 4  # stopped before it settled
    clustered = model.transform(prepared)
    # Relabel clusters by mean spend, highest first (k rows).
    order = clustered.groupBy("_cluster").agg(F.avg("_spend").alias("_mean")).select(
        "_cluster", (F.row_number().over(Window.orderBy(F.desc("_mean"), "_cluster")) - 1).alias("cluster"))
    return clustered.join(F.broadcast(order), "_cluster").select(
        "customer_id", "segment", "total_spend", "order_count", "recency_days", F.col("cluster").cast("int"))


def revenue_forecast(monthly: DataFrame) -> DataFrame:
    """Next month's revenue per product type from its monthly history
    (``monthly_category_revenue``): an ordinary least-squares trend over the
    month index, computed with the ``regr_*`` aggregates. Types with a single
    month of history repeat it."""
    m = monthly.select(
        "product_type", "period", F.col("total_revenue").cast("double").alias("_y"),
        (F.year("period") * 12 + F.month("period")).cast("double").alias("_x"),
    )
    fit = m.groupBy("product_type").agg(
        F.regr_slope("_y", "_x").alias("slope"),
        F.regr_intercept("_y", "_x").alias("_intercept"),
        F.max("_x").alias("_last_x"),
        F.max("period").alias("_last_period"),
        F.max_by("_y", "_x").alias("_last_y"),
        F.count(F.lit(1)).alias("history_months"),
    )
    trend = F.col("_intercept") + F.col("slope") * (F.col("_last_x") + 1)
    return fit.select(
        "product_type",
        F.add_months("_last_period", 1).alias("period"),
        F.when(F.col("slope").isNotNull(), trend).otherwise(F.col("_last_y")).alias("forecast_revenue"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("monthly_trend"),
        "history_months",
        F.when(F.col("slope").isNotNull(), F.lit("linear_trend")).otherwise(F.lit("last_value")).alias("method"),
    )
