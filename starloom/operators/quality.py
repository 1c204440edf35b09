"""Data quality checks: column rules, keys, foreign keys, prices and bands.

Each check returns its violations as a DataFrame, so the refresh can refuse to
publish when any are found and the rows can be inspected. Checks aggregate
before they join (counts per key, then an anti-join against the dimension),
so a hot key crosses the shuffle once per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.functions.money import discounted_price
from starloom.functions.text import is_alphabetic, strip_space
from starloom.operators.staging import column_rules

# Inclusive list-price bands per product type, in currency units.
PRICE_BANDS = {
    "watches": (50, 400),
    "tablets": (300, 800),
    "laptops": (500, 2500),
    "phones": (500, 1200),
}


def check_columns(df: DataFrame, contract: S.Contract) -> DataFrame:
    """One row per declared column rule with the number of rows breaking it
    (zero counts included). Computed in a single aggregation pass."""
    rules = column_rules(contract)
    counts = df.agg(*[F.count_if(~ok).alias(f"r{i}") for i, (_, _, ok) in enumerate(rules)])
    stacked = F.stack(
        F.lit(len(rules)),
        *[x for i, (col, rule, _) in enumerate(rules) for x in (F.lit(col), F.lit(rule), F.col(f"r{i}"))],
    )
    return counts.select(stacked.alias("column_name", "rule", "violations")).select(
        "column_name", "rule", F.col("violations").cast("bigint")
    )


def sales_column_violations(raw_sales: DataFrame) -> DataFrame:
    return check_columns(raw_sales, S.SALES_CONTRACT)


def customer_column_violations(raw_customers: DataFrame) -> DataFrame:
    return check_columns(raw_customers, S.CUSTOMERS_CONTRACT)


def primary_key_violations(df: DataFrame, key: str, table_name: str, distinct_rows: bool) -> DataFrame:
    """Key values that are null or held by two or more rows.

    With ``distinct_rows`` exact repeated rows count once.
    """
    rows = df.distinct() if distinct_rows else df
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return per_key.filter((F.col("row_count") > 1) | F.col(key).isNull()).select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "row_count"
    )


def customer_and_catalog_key_violations(raw_customers: DataFrame, catalog_docs: DataFrame) -> DataFrame:
    customers = primary_key_violations(raw_customers.select(*S.CUSTOMERS.fieldNames()), "customer_id",
                                       "customers", distinct_rows=True)
    products = primary_key_violations(catalog_docs.select("_id", "product_id"), "product_id",
                                      "catalog", distinct_rows=False)
    return customers.unionByName(products)


def foreign_key_violations(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """For each ``fk_column -> dimension`` pair, the key values used by
    ``sales`` that are absent from the dimension, with how many sale rows use
    them.

    One pass over ``sales``: each row yields one (fk_column, key) pair per
    foreign key, the pairs are counted (partial aggregation, so hot keys
    shrink before the shuffle) and anti-joined once with the union of the
    dimensions' keys. A null key never matches and is reported.
    """
    keys = [F.struct(F.lit(fk).alias("fk_column"), F.col(fk).cast("bigint").alias("key_value")) for fk in dims]
    pairs = F.explode(F.array(*keys)) if len(keys) > 1 else keys[0]
    used = (
        sales.select(pairs.alias("_p")).select("_p.*")
        .groupBy("fk_column", "key_value").agg(F.count(F.lit(1)).alias("row_count"))
    )
    known = reduce(DataFrame.unionByName, [
        dim.select(F.lit(fk).alias("fk_column"), F.col(fk).cast("bigint").alias("key_value"))
        for fk, dim in dims.items()
    ]).distinct()
    return used.join(known, ["fk_column", "key_value"], "left_anti")


def sale_price_mismatches(staged_sales: DataFrame, staged_catalog: DataFrame) -> DataFrame:
    """Staged sales whose paid price differs from the list price less the
    promotion percentage, rounded half-up to the cent."""
    listed = staged_catalog.filter(F.col("product_price").isNotNull()).select(
        "product_id", F.col("product_price").alias("list_price")
    )
    checked = staged_sales.join(listed, "product_id").withColumn(
        "expected_price", discounted_price("list_price", "discount_percent")
    )
    return checked.filter(F.col("price") != F.col("expected_price")).select(
        "product_id", "customer_id", "time_stamp", "discount_percent", "price", "list_price", "expected_price"
    )


def price_band_violations(staged_catalog: DataFrame, bands: dict[str, tuple[int, int]] = PRICE_BANDS) -> DataFrame:
    """Products whose list price is outside the band of their type. Types
    compare exactly; products of other types or without price are skipped."""
    lows = F.create_map(*[x for t, (lo, _) in bands.items() for x in (F.lit(t), F.lit(lo))])
    highs = F.create_map(*[x for t, (_, hi) in bands.items() for x in (F.lit(t), F.lit(hi))])
    typed = staged_catalog.filter(F.col("product_type").isin(list(bands)) & F.col("product_price").isNotNull())
    with_band = typed.select(
        "product_id", "product_type", "product_price",
        F.element_at(lows, F.col("product_type")).cast(S.MONEY).alias("band_low"),
        F.element_at(highs, F.col("product_type")).cast(S.MONEY).alias("band_high"),
    )
    return with_band.filter((F.col("product_price") < F.col("band_low")) | (F.col("product_price") > F.col("band_high")))


def promo_code_variants(valid_sales: DataFrame) -> DataFrame:
    """(code, percent) pairs of codes seen at two or more percentages, with
    the number of valid sales of each pair."""
    pairs = valid_sales.groupBy("promo_code", "discount_percent").agg(F.count(F.lit(1)).alias("sales"))
    per_code = Window.partitionBy("promo_code")
    return (
        pairs.withColumn("_variants", F.count(F.lit(1)).over(per_code))
        .filter(F.col("_variants") >= 2)
        .select("promo_code", "discount_percent", "sales")
    )


def duplicate_lines(raw_sales: DataFrame) -> DataFrame:
    """Groups of sale lines equal in all eight source columns (nulls equal),
    with two or more rows. Nothing is removed."""
    return (
        raw_sales.groupBy(*S.SALE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def clean_customer_names(raw_customers: DataFrame) -> DataFrame:
    """Customers whose trimmed first and last names are non-empty and made
    only of letters, carrying the trimmed names."""
    trimmed = raw_customers.select(
        "customer_id",
        strip_space("first_name").alias("first_name"),
        strip_space("last_name").alias("last_name"),
        "email",
        "segment",
    )
    return trimmed.filter(is_alphabetic("first_name") & is_alphabetic("last_name"))


def quarantine_summary(classified_sales: DataFrame) -> DataFrame:
    """Per reason a sales row is kept out of the star: how many rows, their
    share of all rows, and the landing window they came from, for a daily
    data-quality report. ``classified_sales`` is every raw row with its
    ``reason`` (null for a valid sale)."""
    totals = classified_sales.groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    all_rows = Window.partitionBy(F.lit(1))
    # One row per reason (six at most): the share needs the grand total.
    return totals.select(
        F.coalesce("reason", F.lit("valid")).alias("reason"), "rows",
        (F.col("rows") / F.sum("rows").over(all_rows)).alias("share"),
        "first_loaded_at", "last_loaded_at",
    )
