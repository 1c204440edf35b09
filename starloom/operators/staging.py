"""Staging rules: from raw tables to the typed staging layer.

* Sales: a row is staged when its eight source columns are non-null, channel
  and promo_code are at most 20 characters and |price| fits decimal(10,2).
  Repeated rows are separate sales and all stay.
* Customers: distinct rows with no null and within the length limits; a
  customer_id still held by two or more distinct rows is dropped (and
  reported as a key violation by the quality checks).
* Catalog: per non-null product_id the document with the greatest ``_id``
  wins; the price text becomes decimal(10,2), null when not a number.

The rules are predicates and narrow projections, so they fuse into the scan
stage; only the customer and catalog de-duplication shuffle (one aggregation
each), and those tables are small next to sales.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.functions.money import fits_money, price_from_text
from starloom.functions.text import char_length


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def column_rules(contract: S.Contract) -> list[tuple[str, str, Column]]:
    """(column, rule, passes) for each declared column rule.

    ``passes`` is true when the row keeps the rule. A null never breaks a
    length or range rule.
    """
    rules: list[tuple[str, str, Column]] = []
    for name in contract.not_null:
        rules.append((name, "not_null", F.col(name).isNotNull()))
    for name, limit in contract.max_length.items():
        rules.append((name, "max_length", F.coalesce(char_length(name) <= limit, F.lit(True))))
    for name in contract.money_range:
        rules.append((name, "range", F.coalesce(fits_money(name), F.lit(True))))
    return rules


def passes_contract(contract: S.Contract) -> Column:
    """True when a row keeps every column rule of ``contract``."""
    return _all([ok for _, _, ok in column_rules(contract)])


def sales_pass_checks() -> Column:
    """Row predicate of the sales column checks, on raw sales columns."""
    return passes_contract(S.SALES_CONTRACT)


def sales_failure_reason() -> Column:
    """First failed column check of a raw sales row, null when it passes."""
    not_null = _all([F.col(c).isNotNull() for c in S.SALE_COLUMNS])
    short = (char_length("channel") <= 20) & (char_length("promo_code") <= 20)
    return (
        F.when(~not_null, F.lit("null_value"))
        .when(~short, F.lit("too_long"))
        .when(~fits_money("price"), F.lit("out_of_range"))
    )


def stage_sales(raw_sales: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """Staged sales: rows passing the column checks, cast to staging types."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in S.STAGED_SALES.fields]
    if keep_loaded_at:
        cols.append(F.col("loaded_at"))
    return raw_sales.filter(sales_pass_checks()).select(cols)


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Staged customers: one row per customer_id held by exactly one distinct
    valid row.

    One aggregation per customer_id keeps the smallest and largest row; the id
    has a single distinct row exactly when the two are equal. The aggregation
    is partial (map-side), so a customer_id repeated many times is combined
    before the shuffle.
    """
    valid = raw_customers.filter(passes_contract(S.CUSTOMERS_CONTRACT))
    row = F.struct("first_name", "last_name", "email", "segment")
    extremes = valid.groupBy("customer_id").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return extremes.filter(F.col("_lo") == F.col("_hi")).select("customer_id", "_lo.*")


def latest_document_per_product(docs: DataFrame) -> DataFrame:
    """Per non-null product_id, the document with the greatest ``_id``."""
    fields = [c for c in docs.columns if c != "product_id"]
    return (
        docs.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.max_by(F.struct(*fields), F.col("_id")).alias("_doc"))
        .select("product_id", *[F.col(f"_doc.{c}").alias(c) for c in fields])
    )


def stage_catalog(catalog_docs: DataFrame) -> DataFrame:
    """Staged catalog: latest document per product, ``_id`` dropped, price as
    money."""
    latest = latest_document_per_product(catalog_docs.select(*S.CATALOG_DOCS.fieldNames()))
    return latest.select(
        "product_id",
        "product_model",
        "product_type",
        price_from_text("product_price").alias("product_price"),
    )


def product_dimension(staged_catalog: DataFrame) -> DataFrame:
    """Products that may enter the star: model (at most 100 characters) and
    type (at most 50) present."""
    return staged_catalog.filter(
        F.col("product_model").isNotNull()
        & F.col("product_type").isNotNull()
        & (char_length("product_model") <= 100)
        & (char_length("product_type") <= 50)
    ).select("product_id", "product_model", "product_type")


def classify_sales(raw_sales: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Raw sales (all nine columns) with ``reason``: the first check the row
    fails on its way into the star, null for a valid sale.

    Order of checks: null_value, too_long, out_of_range, unknown_product,
    unknown_customer. Product and customer membership come from left joins
    against the (unique) dimension keys, so no sale row is duplicated.
    """
    products = dim_product.select("product_id", F.lit(True).alias("_product_known"))
    customers = dim_customer.select("customer_id", F.lit(True).alias("_customer_known"))
    flagged = (
        raw_sales.withColumn("_column_reason", sales_failure_reason())
        .join(products, "product_id", "left")
        .join(customers, "customer_id", "left")
    )
    reason = (
        F.when(F.col("_column_reason").isNotNull(), F.col("_column_reason"))
        .when(F.col("_product_known").isNull(), F.lit("unknown_product"))
        .when(F.col("_customer_known").isNull(), F.lit("unknown_customer"))
    )
    return flagged.select(*[f.name for f in S.RAW_SALES.fields], reason.alias("reason"))


def quarantine(raw_sales: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every sales row that cannot enter the star, with its first failing
    reason."""
    return classify_sales(raw_sales, dim_product, dim_customer).filter(F.col("reason").isNotNull())


def legacy_as_current(legacy: DataFrame, staged_catalog: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Old five-column dump mapped by name into the current sale layout.

    The old layout has no channel or promotion, so those are null; the rows
    therefore fail the sales column checks and can never be appended to
    staging. ``product_known`` / ``customer_known`` tell whether the keys
    exist in the staged catalog and customers.
    """
    products = staged_catalog.select("product_id", F.lit(True).alias("product_known"))
    customers = staged_customers.select("customer_id", F.lit(True).alias("customer_known"))
    mapped = legacy.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("price").cast(S.MONEY).alias("price"),
        F.col("time_stamp").cast("timestamp_ntz").alias("time_stamp"),
        F.lit(None).cast("string").alias("channel"),
        F.lit(None).cast("string").alias("promo_code"),
        F.lit(None).cast(S.PERCENT).alias("discount_percent"),
    )
    return (
        mapped.join(products, "product_id", "left")
        .join(customers, "customer_id", "left")
        .select(*S.SALE_COLUMNS,
                F.coalesce("product_known", F.lit(False)).alias("product_known"),
                F.coalesce("customer_known", F.lit(False)).alias("customer_known"))
    )
