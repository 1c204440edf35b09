"""Seeded table generation: product models, catalog prices and sales.

Random draws are ``pmod(xxhash64(seed, row id, field), k)``: a pure function
of the row, so the same seed gives the same tables at any partitioning and on
any retry (``rand(seed)`` depends on the partition layout).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.functions.calendar import instant_as_wall_clock
from starloom.functions.money import discounted_price
from starloom.functions.text import derive_email
from starloom.operators.keys import small_dense_ids
from starloom.operators.ordering import ordered_positions
from starloom.operators.quality import PRICE_BANDS

FIRST_PRODUCT_ID = 1000
CHANNELS = ["Online", "In-Store", "Mobile App"]
# Promotion codes with their discount percentages; 'None' (no promotion) is
# drawn half of the time and each code a sixth.
PROMOTIONS = [("None", 0), ("None", 0), ("None", 0), ("Holiday Sale", 10), ("Cyber Monday", 15),
              ("Black Friday", 20)]


def draw(seed: int, row_id: Column, field: str, k) -> Column:
    """Uniform integer in [0, k) for this row and field."""
    kk = k if isinstance(k, Column) else F.lit(k)
    return F.pmod(F.xxhash64(F.lit(seed), row_id, F.lit(field)), kk.cast("bigint"))


def expand_product_models(specs: DataFrame) -> DataFrame:
    """One model per (family, version, suffix): ``family + ' ' + version +
    suffix`` untrimmed, numbered from 1000 in category, family, version,
    suffix order. Rows at one position all keep their models, ordered by content.

    Each family's first id is the number of models of all earlier families:
    a running sum over families (one row each), computed with bucketed
    ordering rather than one global window over all models.
    """
    families = specs.select(
        "category_pos", "category", "family_pos", "family", "versions", "suffixes",
        (F.col("category_pos").cast("bigint") * F.lit(1 << 32) + F.col("family_pos")).alias("_order"),
        (F.size("versions") * F.size("suffixes")).cast("bigint").alias("_models"),
        F.to_json(F.struct("category", "versions", "suffixes")).alias("_content"),
    )
    placed = ordered_positions(families, "_order", descending=False, tie_breakers=["family", "_content"],
                               running=[("_models", "_through")])
    with_versions = placed.select("*", F.posexplode("versions").alias("_vpos", "_version"))
    models = with_versions.select("*", F.posexplode("suffixes").alias("_spos", "_suffix"))
    first = F.col("_through") - F.col("_models")
    position = first + F.col("_vpos") * F.size("suffixes") + F.col("_spos")
    return models.select(
        (F.lit(FIRST_PRODUCT_ID) + position).cast("bigint").alias("product_id"),
        F.concat(F.col("family"), F.lit(" "), F.col("_version"), F.col("_suffix")).alias("product_model"),
        F.col("category").alias("product_type"),
    )


def generate_catalog(models: DataFrame, seed: int, bands: dict[str, tuple[int, int]] = PRICE_BANDS) -> DataFrame:
    """Models with a whole list price drawn uniformly from their type's band
    (null for a type without a band)."""
    lows = F.create_map(*[x for t, (lo, _) in bands.items() for x in (F.lit(t), F.lit(lo))])
    highs = F.create_map(*[x for t, (_, hi) in bands.items() for x in (F.lit(t), F.lit(hi))])
    lo = F.element_at(lows, F.col("product_type"))
    hi = F.element_at(highs, F.col("product_type"))
    price = lo + draw(seed, F.col("product_id"), "price", hi - lo + 1)
    return models.select("product_id", "product_model", "product_type", price.cast(S.MONEY).alias("product_price"))


def generate_transactions(spark: SparkSession, catalog: DataFrame, n: int, n_customers: int,
                          end: dt.datetime, seed: int, years: int = 2) -> DataFrame:
    """``n`` sales against ``catalog`` products with a list price.

    Product, customer (1..n_customers), quantity (1-3), time (the ``years``
    before ``end``), channel and promotion are uniform draws per sale; the paid
    price is the list price less the promotion percentage, half-up to cents.
    Products are numbered 0..P-1 once so a draw picks one by equi-join.
    """
    priced = catalog.filter(F.col("product_price").isNotNull()).select("product_id", "product_price")
    indexed = small_dense_ids(priced.select("product_id"), "_idx", id_type="bigint").join(priced, "product_id")
    products = indexed.count()
    start = end.replace(year=end.year - years)
    span_micros = (end - start) // dt.timedelta(microseconds=1)
    start_micros = (start - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    rid = F.col("id")
    promo_codes = F.array(*[F.lit(c) for c, _ in PROMOTIONS])
    promo_pcts = F.array(*[F.lit(p) for _, p in PROMOTIONS])
    promo = draw(seed, rid, "promotion", len(PROMOTIONS)) + 1
    sales = spark.range(n).select(
        (draw(seed, rid, "product", products) + 1).alias("_idx"),
        (draw(seed, rid, "customer", n_customers) + 1).alias("customer_id"),
        (draw(seed, rid, "quantity", 3) + 1).cast("int").alias("quantity"),
        instant_as_wall_clock(F.timestamp_micros(F.lit(start_micros) + draw(seed, rid, "time", span_micros)))
        .alias("time_stamp"),
        F.element_at(F.array(*[F.lit(c) for c in CHANNELS]), (draw(seed, rid, "channel", 3) + 1).cast("int"))
        .alias("channel"),
        F.element_at(promo_codes, promo.cast("int")).alias("promo_code"),
        F.element_at(promo_pcts, promo.cast("int")).cast(S.PERCENT).alias("discount_percent"),
    )
    return sales.join(indexed, "_idx").select(
        "product_id", "customer_id", "quantity",
        discounted_price("product_price", "discount_percent").alias("price"),
        "time_stamp", "channel", "promo_code", "discount_percent",
    )


# Syllables for invented names; a name is two or three of them, capitalised.
NAME_SYLLABLES = ["ka", "lo", "mi", "ra", "ven", "to", "sa", "rin", "da", "el", "no", "bri", "tha", "mor",
                  "li", "ze", "ga", "ros", "wen", "fi"]
SEGMENTS = ["Consumer", "Corporate", "Home Office"]
EMAIL_DOMAIN = "example.com"


def _invented_name(seed: int, row_id: Column, field: str) -> Column:
    syllables = F.array(*[F.lit(s) for s in NAME_SYLLABLES])
    parts = [F.element_at(syllables, (draw(seed, row_id, f"{field}{i}", len(NAME_SYLLABLES)) + 1).cast("int"))
             for i in range(3)]
    two = F.concat(parts[0], parts[1])
    three = F.concat(parts[0], parts[1], parts[2])
    word = F.when(draw(seed, row_id, f"{field}-len", 2) == 0, two).otherwise(three)
    return F.initcap(word)


def generate_customers(spark: SparkSession, n: int, seed: int, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Customers 1..n with invented alphabetic names, an email made of first
    and last name (no separator, case kept) and a uniform segment."""
    rid = F.col("id")
    people = spark.range(1, n + 1).select(
        rid.alias("customer_id"),
        _invented_name(seed, rid, "first").alias("first_name"),
        _invented_name(seed, rid, "last").alias("last_name"),
        F.element_at(F.array(*[F.lit(s) for s in SEGMENTS]), (draw(seed, rid, "segment", 3) + 1).cast("int"))
        .alias("segment"),
    )
    return people.select("customer_id", "first_name", "last_name",
                         derive_email("first_name", "last_name", domain).alias("email"), "segment")
