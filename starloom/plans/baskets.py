"""Which products sell together.

A basket is the set of products one customer bought on one day. A basket of n products has
n * (n - 1) / 2 pairs, which for a wholesale buyer is far more than could be shuffled. So
products are dealt into blocks, and what moves is the parts of baskets: each pair of blocks
is one group, which counts its own pairs and returns only those that occur often enough.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import sale_date
from starloom.session import spread, written

MIN_BASKETS = 3
PAIRS = 4_000_000  # pairs that a group of two blocks counts, on average
LEAST_BLOCKS = 8


def baskets(valid_sales: DataFrame) -> DataFrame:
    """One row per customer and day, with the different ``products`` bought, in order."""
    return valid_sales.groupBy("customer_id", sale_date("time_stamp").alias("date")).agg(
        F.array_sort(F.collect_set("product_id")).alias("products"))


def _count_pairs(parts: pa.Table, min_baskets: int) -> pa.Table:
    """Pairs of a product in ``first`` and one in ``second`` of the same row, with the number of
    rows that hold both. Rows of one block with itself hold each pair once, smaller id first."""
    sides = []
    for name in ("first", "second"):
        lists = parts[name].combine_chunks()
        products, codes = np.unique(lists.flatten().to_numpy(zero_copy_only=False), return_inverse=True)
        sides.append((products, codes, lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)))
    (lows, low, n_low), (highs, high, n_high) = sides
    # Each product of ``first`` meets the whole ``second`` of its row.
    meets = np.repeat(n_high, n_low)
    begins = np.repeat(np.cumsum(n_high) - n_high, n_low)
    place = np.arange(meets.sum()) + np.repeat(begins - (np.cumsum(meets) - meets), meets)
    pairs = np.repeat(low * len(highs), meets) + high[place]
    if parts["i"][0] == parts["j"][0]:  # both sides have the same products
        pairs = pairs[pairs // len(highs) < pairs % len(highs)]
    pairs, baskets = np.unique(pairs, return_counts=True)
    often = baskets >= min_baskets
    pairs = pairs[often]
    return pa.table({"low": lows[pairs // len(highs)], "high": highs[pairs % len(highs)], "baskets": baskets[often].astype(np.int64)})


def shared_baskets(held: DataFrame, min_baskets: int, blocks: int) -> DataFrame:
    """Each pair of different products that share at least ``min_baskets`` baskets, once."""
    def block(product):
        return F.pmod(F.xxhash64(product), F.lit(blocks)).cast("int")

    parts = F.transform(F.array_sort(F.array_distinct(F.transform("products", block))), lambda b: F.struct(
        b.alias("block"), F.filter("products", lambda p: block(p) == b).alias("products")))
    first = held.where(F.size("products") > 1).select(parts.alias("parts")).select("parts", F.posexplode("parts").alias("place", "one"))
    both = first.select("one", F.explode(F.slice("parts", F.col("place") + 1, F.size("parts"))).alias("other")).select(
        F.col("one.block").alias("i"), F.col("other.block").alias("j"),
        F.col("one.products").alias("first"), F.col("other.products").alias("second"))
    # A block with itself has no pair where the basket holds one product of it.
    both = both.where((F.col("i") != F.col("j")) | (F.size("first") > 1))
    return spread(both, "i", "j").groupBy("i", "j").applyInArrow(
        lambda rows: _count_pairs(rows, min_baskets), "low bigint, high bigint, baskets bigint")


def bought_together(valid_sales: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Ordered pairs of different products that share at least ``min_baskets`` baskets.

    ``confidence`` is the share of the first product's baskets that hold the second too;
    ``lift`` compares it with the share of all baskets. Repeated lines and quantities don't
    matter, and every pair appears in both directions.
    """
    held = written(baskets(valid_sales), "baskets")
    n = F.size("products").cast("bigint")
    total, pairs = held.agg(F.count(F.lit(1)), F.coalesce(F.sum(n * (n - 1) / 2), F.lit(0.0))).first()
    single = written(held.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(
        F.count(F.lit(1)).cast("double").alias("own")).where(F.col("own") >= min_baskets), "product-baskets")
    blocks = max(LEAST_BLOCKS, math.ceil(math.sqrt(2 * pairs / PAIRS)))
    often = written(shared_baskets(held, min_baskets, blocks), "product-pairs")
    both = often.select("baskets", F.explode(F.array(
        F.struct(F.col("low").alias("product_id"), F.col("high").alias("with_product_id")),
        F.struct(F.col("high").alias("product_id"), F.col("low").alias("with_product_id")))).alias("pair")).select("pair.*", "baskets")
    other = single.select(F.col("product_id").alias("with_product_id"), F.col("own").alias("other"))
    return both.join(single, "product_id").join(other, "with_product_id").select(
        "product_id", "with_product_id", "baskets", (F.col("baskets") / F.col("own")).alias("confidence"),
        (F.col("baskets") * F.lit(float(total)) / (F.col("own") * F.col("other"))).alias("lift"))
