"""Catalog maintenance: merging later product documents by product id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import price_from_text


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per product_id the update with the latest ``updated_at``, ties broken
    by the greatest ``_id``, price text as money."""
    fields = ["product_model", "product_type", "product_price"]
    latest = updates.groupBy("product_id").agg(
        F.max_by(F.struct(*fields), F.struct("updated_at", "_id")).alias("_u")
    )
    return latest.select(
        "product_id", "_u.product_model", "_u.product_type",
        price_from_text(F.col("_u.product_price")).alias("product_price"),
    )


def upsert(target: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Replace target rows whose key is in ``incoming`` (entirely, nulls
    included), keep the others, add new keys. ``incoming`` must be unique on
    ``keys``."""
    kept = target.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*target.columns))


def catalog_upsert(staged_catalog: DataFrame, updates: DataFrame) -> DataFrame:
    return upsert(staged_catalog, latest_updates(updates), ["product_id"])


def price_changes(staged_catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """For each product whose latest update changes its list price: the old
    and new price, the change and the relative change, and when it was
    updated. Products new to the catalog, and prices missing on either side,
    are left out."""
    fields = ["product_price", "updated_at"]
    latest = updates.groupBy("product_id").agg(
        F.max_by(F.struct(*fields), F.struct("updated_at", "_id")).alias("_u")
    ).select("product_id", price_from_text(F.col("_u.product_price")).alias("new_price"),
             F.col("_u.updated_at").alias("updated_at"))
    joined = staged_catalog.select("product_id", F.col("product_price").alias("old_price")).join(latest, "product_id")
    changed = joined.filter(F.col("old_price").isNotNull() & F.col("new_price").isNotNull()
                            & (F.col("old_price") != F.col("new_price")))
    return changed.select(
        "product_id", "old_price", "new_price",
        (F.col("new_price") - F.col("old_price")).alias("change"),
        F.try_divide(F.col("new_price").cast("double") - F.col("old_price").cast("double"),
                     F.col("old_price").cast("double")).alias("relative_change"),
        "updated_at",
    )


def list_prices(sales: DataFrame, staged_catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """``sales`` with the ``list_price`` in force at each sale: that of its product's latest
    update until then (ties: the greatest ``_id``), or else of the staged catalog. It is null
    where the text of that price is not a number.

    Each price holds from its update to the next, so a sale meets one of them at most.
    """
    at_once = updates.groupBy("product_id", "updated_at").agg(F.max_by("product_price", "_id").alias("_text"))
    later = F.lead("updated_at").over(Window.partitionBy("product_id").orderBy("updated_at"))
    changes = at_once.where("updated_at is not null").select(
        F.col("product_id").alias("_product"), F.col("updated_at").alias("_from"), later.alias("_until"),
        price_from_text("_text").alias("_price"))
    first = staged_catalog.select("product_id", F.col("product_price").alias("_first_price"))
    in_force = (
        (F.col("product_id") == F.col("_product")) & (F.col("time_stamp") >= F.col("_from"))
        & (F.col("_until").isNull() | (F.col("time_stamp") < F.col("_until")))
    )
    price = F.when(F.col("_from").isNotNull(), F.col("_price")).otherwise(F.col("_first_price"))
    return sales.join(first, "product_id", "left").join(changes, in_force, "left").select(
        *[sales[c] for c in sales.columns], price.alias("list_price"))
