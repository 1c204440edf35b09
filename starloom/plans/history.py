"""Products as they changed over time, and sales under the version in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import line_revenue, price_from_text
from starloom.operators.keys import number_rows
from starloom.session import written

VALUES = ["product_model", "product_type", "product_price"]


def catalog_versions(staged_catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each product and the time it was in force.

    The staged catalog row comes first, in force since ever (null ``valid_from``). Each
    update then replaces all values, nulls included; of several at one instant the one with
    the greatest ``_id`` counts, and one that changes nothing starts no version.
    ``valid_to`` is exclusive and null for the current version, so a product's intervals
    neither overlap nor leave gaps.
    """
    changes = updates.groupBy("product_id", F.col("updated_at").alias("valid_from")).agg(
        F.max_by(F.struct(*VALUES), F.col("_id")).alias("new")).select(
        "product_id", "valid_from", "new.product_model", "new.product_type", price_from_text(F.col("new.product_price")).alias("product_price"))
    first = staged_catalog.select("product_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), *VALUES)
    in_time = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("valid_from"))
    values = F.struct(*VALUES)
    number = F.row_number().over(in_time)
    changed = first.unionByName(changes).withColumn("new", (number == 1) | ~values.eqNullSafe(F.lag(values).over(in_time))).where("new")
    return number_rows(changed.select(
        "product_id", number.cast("int").alias("version_no"), *VALUES, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to")),
        "version_key")


def versioned_sales(valid_sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Each valid sale with the key of the product version it was made under."""
    known = versions.select(F.col("product_id").alias("_product"), "valid_from", "valid_to", "version_key")
    in_force = ((F.col("product_id") == F.col("_product"))
                & (F.col("valid_from").isNull() | (F.col("time_stamp") >= F.col("valid_from")))
                & (F.col("valid_to").isNull() | (F.col("time_stamp") < F.col("valid_to"))))
    return valid_sales.join(known, in_force).select(*valid_sales.columns, "version_key")


def catalog_history(staged_catalog: DataFrame, updates: DataFrame, valid_sales: DataFrame) -> DataFrame:
    """The versions, with the sales made under each. Both the version table and the sales
    fact with its ``version_key`` are written on the way."""
    versions = written(catalog_versions(staged_catalog, updates), "product-versions")
    fact = written(versioned_sales(valid_sales, versions), "versioned-sales")
    sold = fact.groupBy("version_key").agg(F.count(F.lit(1)).alias("sales"), F.sum(line_revenue("price", "quantity")).alias("total_revenue"))
    return versions.join(sold, "version_key", "left").select(
        "version_key", "product_id", "version_no", *VALUES, "valid_from", "valid_to", F.coalesce("sales", F.lit(0)).alias("sales"),
        F.coalesce("total_revenue", F.lit(0)).cast("decimal(31,2)").alias("total_revenue"))
