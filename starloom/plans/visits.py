"""Shopping visits: a customer's sales with no more than half an hour between them.

Visits are built from parts, and parts merge in any order. Sales of one customer and day
form the first parts, so that a customer with very many sales is no single task; what is
merged per customer is a row for each part. A stream adds the parts of each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import sale_date
from starloom.functions.money import line_revenue
from starloom.session import spread

PAUSE = "INTERVAL 30 MINUTES"


def _numbered(rows: DataFrame, keys: list[str], begin: str, end: str) -> DataFrame:
    """Add ``visit``, which grows wherever ``begin`` lies more than the pause behind every
    earlier ``end``."""
    order = Window.partitionBy(*keys).orderBy(begin, end)
    latest = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col(begin) > latest + F.expr(PAUSE), F.lit(False)).cast("int")
    return rows.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def visit_parts(valid_sales: DataFrame) -> DataFrame:
    """Visits within one day, with the set of products bought."""
    keys = ["customer_id", "date"]
    dealt = spread(valid_sales.withColumn("date", sale_date("time_stamp")), *keys)
    return _numbered(dealt, keys, "time_stamp", "time_stamp").groupBy(*keys, "visit").agg(
        F.min("time_stamp").alias("visit_start"), F.max("time_stamp").alias("visit_end"), F.count(F.lit(1)).alias("sales"),
        F.collect_set("product_id").alias("bought"), F.sum(line_revenue("price", "quantity")).alias("revenue")).drop("date", "visit")


def merge_visits(parts: DataFrame) -> DataFrame:
    """Whole visits from parts of them, which may overlap."""
    return _numbered(parts, ["customer_id"], "visit_start", "visit_end").groupBy("customer_id", "visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("sales").alias("sales"),
        F.size(F.array_distinct(F.flatten(F.collect_list("bought")))).cast("bigint").alias("products"),
        F.sum("revenue").cast("decimal(31,2)").alias("total_revenue")).drop("visit")
