"""Revenue at every level of five attributes, for drilling down."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import month_period
from starloom.session import written

LEVELS = ["period", "product_type", "segment", "channel_name", "promo_code"]


def revenue_cube(sales: DataFrame) -> DataFrame:
    """Revenue, units, sale lines and different customers for every combination of month,
    product type, segment, channel and promotion, and for every subset of the five; columns
    outside a subset are null.

    Sums add up, so those of all levels come from the sums of the full combinations. Different
    customers don't: each customer's combinations are gathered as numbers in which every
    attribute has bits of its own. Without the bits of the attributes outside a level, equal
    numbers are the same cell, in which the customer counts once.
    """
    rows = sales.select("customer_id", month_period("calendar_year", "calendar_month").alias("period"), *LEVELS[1:],
                        "line_revenue", "product_quantity")
    sums = written(rows.groupBy(*LEVELS).agg(
        F.sum("line_revenue").alias("revenue"), F.sum("product_quantity").alias("quantity"), F.count(F.lit(1)).alias("sales")), "cube-sums")
    # From 1 for each attribute, as 0 stands for one outside the level. These tables are small.
    values = {c: written(sums.select(c).distinct().select(c, F.row_number().over(Window.orderBy(c)).cast("bigint").alias(f"_{c}")),
                         "cube-values") for c in LEVELS}
    masks, code, used = [], F.lit(0).cast("bigint"), 0
    for c in LEVELS:
        width = values[c].count().bit_length()
        masks.append(((1 << width) - 1) << used)
        code = code.bitwiseOR(F.shiftleft(F.col(f"_{c}"), used))
        used += width
    if used > 63:
        raise ValueError("the five attributes have too many different values for a cube")
    levels = [sum(m for i, m in enumerate(masks) if level >> i & 1) for level in range(1 << len(LEVELS))]

    def coded(df: DataFrame) -> DataFrame:
        return reduce(lambda d, c: d.join(values[c], c), LEVELS, df).withColumn("code", code)

    bought = coded(rows.select("customer_id", *LEVELS)).select("customer_id", "code").distinct()
    cells = F.flatten(F.array(*[F.array_distinct(F.transform("codes", _keeping(m))) for m in levels]))
    customers = bought.groupBy("customer_id").agg(F.collect_list("code").alias("codes")).select(F.explode(cells).alias("cell")).groupBy(
        "cell").agg(F.count(F.lit(1)).alias("customers"))
    mask = F.explode(F.array(*[F.lit(m).cast("bigint") for m in levels])).alias("mask")
    spread = coded(sums).select("*", mask).withColumn("cell", F.col("code").bitwiseAND(F.col("mask")))
    added = spread.groupBy("cell").agg(
        *[F.min(F.when(F.col("mask").bitwiseAND(F.lit(m).cast("bigint")) != 0, F.col(c))).alias(c) for c, m in zip(LEVELS, masks)],
        F.sum("revenue").cast("decimal(31,2)").alias("total_revenue"), F.sum("quantity").alias("total_quantity"), F.sum("sales").alias("sales"))
    return added.join(customers, "cell").select(*LEVELS, "total_revenue", "total_quantity", "sales", "customers")


def _keeping(mask: int) -> Callable[[Column], Column]:
    return lambda number: number.bitwiseAND(F.lit(mask).cast("bigint"))
