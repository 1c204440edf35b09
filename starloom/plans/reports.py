"""Business reports over enriched sales.

Every function takes the enriched sales frame (``Star.enriched()`` or
``star.enriched_sales(staging)``): one row per valid sale with its product,
customer, day, channel and promotion attributes and ``line_revenue``. Revenue
is always the unit price paid times quantity: the price already carries its
discount and is never reduced again.

All aggregates are sums and counts, which Spark plans as partial (map-side)
plus final hash aggregation, so a hot product or customer is combined before
the shuffle. Sums of money stay exact in decimal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import month_period
from starloom.functions.money import revenue_sum
from starloom.operators.catalog import list_prices
from starloom.operators.ordering import ordered_positions, with_rank, with_ranks
from starloom.session import cut_lineage, written


def _rev() -> "F.Column":
    return F.sum("line_revenue")


def _qty() -> "F.Column":
    return F.sum("product_quantity").cast("bigint")


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Total revenue per product type, highest first."""
    return (
        sales.groupBy("product_type").agg(_rev().alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc("product_type"))
    )


def category_revenue_quantity(sales: DataFrame) -> DataFrame:
    """Revenue and units per product type, highest revenue first."""
    return (
        sales.groupBy("product_type").agg(_rev().alias("total_revenue"), _qty().alias("total_quantity"))
        .orderBy(F.desc("total_revenue"), F.asc("product_type"))
    )


def monthly_category_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month and product type; months without sales are
    absent. ``period`` is the month's first day."""
    return (
        sales.groupBy("calendar_year", "calendar_month", "product_type")
        .agg(_rev().alias("total_revenue"))
        .withColumn("period", month_period("calendar_year", "calendar_month"))
        .orderBy("calendar_year", "calendar_month", "product_type")
    )


def revenue_by_segment(sales: DataFrame) -> DataFrame:
    """Total revenue per customer segment."""
    return sales.groupBy("segment").agg(_rev().alias("revenue"))


def customer_behavior(sales: DataFrame) -> DataFrame:
    """Per buying customer: segment, sale lines and total spend."""
    return sales.groupBy("customer_id", "segment").agg(
        F.count(F.lit(1)).alias("order_count"), _rev().alias("total_spend")
    )


def buyer_type(order_count) -> "F.Column":
    n = F.col(order_count) if isinstance(order_count, str) else order_count
    return (
        F.when(n == 1, F.lit("One-Time"))
        .when(n <= 5, F.lit("Repeat (2-5)"))
        .otherwise(F.lit("Loyal (6+)"))
    )


def buyer_types(behavior: DataFrame) -> DataFrame:
    """Customer behaviour rows labelled by buyer tier."""
    return behavior.withColumn("buyer_type", buyer_type("order_count"))


def buyer_type_distribution(behavior: DataFrame) -> DataFrame:
    """Buying customers per tier, largest first; empty tiers absent."""
    return (
        buyer_types(behavior).groupBy("buyer_type").agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("buyer_type"))
    )


def segment_summary(behavior: DataFrame) -> DataFrame:
    """Per segment: mean spend and mean sale lines per buying customer."""
    n = F.count(F.lit(1))
    return behavior.groupBy("segment").agg(
        (F.sum("total_spend").cast("double") / n).alias("avg_spend"),
        (F.sum("order_count").cast("double") / n).alias("avg_orders"),
        n.alias("customers"),
    )


def revenue_by_channel(sales: DataFrame) -> DataFrame:
    """Total revenue per channel, highest first."""
    return (
        sales.groupBy("channel_name").agg(_rev().alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc("channel_name"))
    )


def revenue_by_promotion(sales: DataFrame) -> DataFrame:
    """Total revenue per promotion code (percentages merged), highest first."""
    return (
        sales.groupBy("promo_code").agg(_rev().alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc("promo_code"))
    )


def channel_promotion_impact(sales: DataFrame) -> DataFrame:
    """Revenue and units per (channel, promotion code)."""
    return sales.groupBy("channel_name", "promo_code").agg(
        _rev().alias("total_revenue"), _qty().alias("total_quantity")
    )


def top_products(sales: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` model names with the highest revenue (ids sharing a name are
    added together). Planned as a partial aggregation and a top-k."""
    return (
        sales.groupBy("product_model").agg(_rev().alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc("product_model"))
        .limit(n)
    )


def monthly_sales_for_year(sales: DataFrame, year: int) -> DataFrame:
    """Revenue and units per month of ``year``."""
    return (
        sales.filter(F.col("calendar_year") == year)
        .groupBy("calendar_month").agg(_rev().alias("total_revenue"), _qty().alias("total_quantity"))
        .orderBy("calendar_month")
    )


def promotions_by_orders(sales: DataFrame, no_promotion: str = "None") -> DataFrame:
    """Sale lines per promotion code other than the no-promotion code."""
    return (
        sales.filter(F.col("promo_code") != no_promotion)
        .groupBy("promo_code").agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("orders"), F.asc("promo_code"))
    )


def product_revenue_vs_quantity(sales: DataFrame) -> DataFrame:
    """Each sold product's revenue and units with its rank on each."""
    per_product = sales.groupBy("product_id", "product_model", "product_type").agg(
        _rev().alias("total_revenue"), _qty().alias("total_quantity")
    )
    ranked = with_ranks(written(per_product), {"total_revenue": "revenue_rank", "total_quantity": "quantity_rank"})
    return ranked.select(
        "product_id", "product_model", "product_type", "total_revenue", "total_quantity",
        "revenue_rank", "quantity_rank",
    )


def best_sellers_by_channel(sales: DataFrame) -> DataFrame:
    """Per channel, every sold product's units, revenue and rank by units."""
    per_pair = sales.groupBy("channel_name", "product_id").agg(
        _qty().alias("total_quantity"), _rev().alias("total_revenue")
    )
    ranked = with_rank(written(per_pair), "total_quantity", "quantity_rank", within=["channel_name"])
    return ranked.select("channel_name", "product_id", "total_quantity", "total_revenue", "quantity_rank")


def category_growth(monthly: DataFrame) -> DataFrame:
    """Month-on-month revenue change per product type, from
    ``monthly_category_revenue``. A gap month is not bridged: the previous
    revenue is that of the immediately preceding calendar month or null."""
    months = Window.partitionBy("product_type").orderBy("period")
    adjacent = F.lag("period").over(months) == F.add_months("period", -1)
    joined = monthly.withColumn("previous_revenue", F.when(adjacent, F.lag("total_revenue").over(months)))
    change = F.col("total_revenue") - F.col("previous_revenue")
    return joined.select(
        "product_type", "period", "total_revenue", "previous_revenue",
        change.alias("change"),
        F.when(F.col("previous_revenue") != 0,
               change.cast("double") / F.col("previous_revenue").cast("double")).alias("growth"),
    )


def spending_tiers(behavior: DataFrame, bounds: Sequence[float]) -> DataFrame:
    """Buying customers and their revenue per band of total spend.

    Tier i holds spend in [bounds[i-1], bounds[i]); tier 0 is below the first
    bound and the last tier is at or above the last bound.
    """
    bounds = sorted(bounds)
    spend = F.col("total_spend")
    tier = F.lit(len(bounds))
    for i in reversed(range(len(bounds))):
        tier = F.when(spend < F.lit(bounds[i]).cast("decimal(31,2)"), F.lit(i)).otherwise(tier)
    money = "decimal(31,2)"
    lower = F.lit(None).cast(money)
    upper = F.lit(None).cast(money)
    t = F.col("tier")
    for i, b in enumerate(bounds):
        lower = F.when(t == i + 1, F.lit(b).cast(money)).otherwise(lower)
        upper = F.when(t == i, F.lit(b).cast(money)).otherwise(upper)
    return (
        behavior.withColumn("tier", tier.cast("int"))
        .groupBy("tier")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("total_spend").cast("decimal(31,2)").alias("revenue"))
        .select("tier", lower.alias("lower_bound"), upper.alias("upper_bound"), "customers", "revenue")
    )


def promotion_lift(sales: DataFrame, no_promotion: str = "None") -> DataFrame:
    """Mean units and revenue per sale line for each code, relative to the
    no-promotion code's means (1.0 for that code, null when it has no sales).

    The per-code table (one row per code) is materialised once; the baseline
    means are read from it as two numbers and applied as literals.
    """
    per_code = cut_lineage(sales.groupBy("promo_code").agg(
        F.count(F.lit(1)).alias("sales"),
        (F.sum("product_quantity").cast("double") / F.count(F.lit(1))).alias("avg_units"),
        (F.sum("line_revenue").cast("double") / F.count(F.lit(1))).alias("avg_revenue"),
    ))
    base = per_code.filter(F.col("promo_code") == no_promotion).select("avg_units", "avg_revenue").first()
    base_units = F.lit(base["avg_units"] if base else None).cast("double")
    base_revenue = F.lit(base["avg_revenue"] if base else None).cast("double")
    return per_code.select(
        "promo_code", "sales", "avg_units", "avg_revenue",
        F.try_divide(F.col("avg_units"), base_units).alias("units_lift"),
        F.try_divide(F.col("avg_revenue"), base_revenue).alias("revenue_lift"),
    )


def weekday_weekend_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, units, sale lines and distinct sale days on weekdays versus
    weekend days."""
    per_day = sales.groupBy("weekday_indicator", "date").agg(
        _rev().alias("_rev"), _qty().alias("_qty"), F.count(F.lit(1)).alias("_n")
    )
    return per_day.groupBy("weekday_indicator").agg(
        F.sum("_rev").cast("decimal(31,2)").alias("total_revenue"),
        F.sum("_qty").cast("bigint").alias("total_quantity"),
        F.sum("_n").cast("bigint").alias("sales"),
        F.count(F.lit(1)).alias("days"),
    )


def daily_channel_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and sale lines per day and channel."""
    return sales.groupBy("date", "channel_name").agg(
        _rev().alias("total_revenue"), F.count(F.lit(1)).alias("sales")
    )


def product_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Each sold product's share of total revenue and the cumulative share
    down the ranking (revenue descending, product_id ascending)."""
    per_product = sales.groupBy("product_id").agg(_rev().alias("total_revenue"))
    return _concentration(per_product, "product_id", "total_revenue")


def customer_revenue_concentration(behavior: DataFrame) -> DataFrame:
    """Each buying customer's share of total revenue and the cumulative share
    down the ranking (spend descending, customer_id ascending)."""
    return _concentration(behavior.select("customer_id", "total_spend"), "customer_id", "total_spend")


def _concentration(df: DataFrame, key: str, value: str) -> DataFrame:
    ordered = ordered_positions(
        df, value, tie_breakers=[key], position_col="position",
        running=[(value, "_cum")], total=[(value, "_all")],
    )
    return ordered.select(
        key, value, "position",
        (F.col(value).cast("double") / F.col("_all").cast("double")).alias("share"),
        (F.col("_cum").cast("double") / F.col("_all").cast("double")).alias("cumulative_share"),
    )


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many return, and what they spend,
    in each later month."""
    month = month_period("calendar_year", "calendar_month")
    per_month = sales.groupBy("customer_id", month.alias("month")).agg(_rev().alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = F.year("month") * 12 + F.month("month") - F.year("cohort_month") * 12 - F.month("cohort_month")
    cohorts = per_month.withColumn("cohort_month", first).groupBy("cohort_month", months.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("decimal(31,2)").alias("total_revenue"))
    # Every customer buys in the first month of their cohort.
    size = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "total_revenue")


def promotion_cost(valid_sales: DataFrame, staged_catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """What each promotion gives away against the list price in force at each sale.

    ``unpriced_sales`` had no valid list price then; they count in no amount.
    """
    priced = list_prices(valid_sales, staged_catalog, updates)
    has_price = F.col("list_price").isNotNull()

    def total(price: str) -> "F.Column":
        amount = F.when(has_price, F.col(price))
        return F.coalesce(revenue_sum(amount, "quantity"), F.lit(0)).cast("decimal(31,2)")

    totals = priced.groupBy("promo_code").agg(
        F.count(F.lit(1)).alias("sales"), F.count_if(~has_price).alias("unpriced_sales"),
        total("list_price").alias("list_value"), total("price").alias("total_revenue"))
    given = F.col("list_value") - F.col("total_revenue")
    return totals.withColumn("discount_given", given).withColumn("discount_share", F.try_divide(
        F.col("discount_given").cast("double"), F.col("list_value").cast("double")))
