"""The star schema: staging, valid sales, dimensions and the sales fact.

A *valid sale* is a staged sale whose product is in ``dim_product`` and whose
customer is in ``dim_customer``; repeats each count. The fact has one row per
valid sale. Dimensions hold members exactly as written (case and blanks
matter).

Reports read the *enriched* sales frame: one wide row per fact row with the
product, customer, day, channel and promotion attributes. From a published
star it is the fact joined to its five dimensions by key. Built straight from
staging it skips the surrogate keys: the fact-to-dimension joins are one-to-one
lookups, so attributes can be carried from the validity joins and the day
attributes computed from the timestamp. The rows are the same; the plan reads
sales once and joins it only to products and customers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.functions.calendar import calendar_columns, date_key, sale_date, weekday_indicator
from starloom.functions.money import line_revenue
from starloom.operators import staging as stg
from starloom.operators.keys import number_written, small_dense_ids
from starloom.session import run_concurrently, spread, written

ENRICHED_COLUMNS = [
    "product_id", "product_model", "product_type", "customer_id", "segment", "date",
    "calendar_year", "calendar_month", "weekday_indicator", "channel_name", "promo_code",
    "discount_percent", "product_quantity", "product_price", "line_revenue",
]

SHARES = 8


@dataclass
class Staging:
    """The three staging tables: sales (eight typed source columns, optionally
    with ``id``), customers and catalog."""

    sales: DataFrame
    customers: DataFrame
    catalog: DataFrame

    @classmethod
    def from_raw(cls, raw_sales: DataFrame, raw_customers: DataFrame, catalog_docs: DataFrame) -> "Staging":
        return cls(
            sales=stg.stage_sales(raw_sales),
            customers=stg.stage_customers(raw_customers),
            catalog=stg.stage_catalog(catalog_docs),
        )

    def dim_product(self) -> DataFrame:
        return stg.product_dimension(self.catalog)

    def dim_customer(self) -> DataFrame:
        return self.customers

    def valid_sales(self, with_attributes: bool = True) -> DataFrame:
        """Staged sales whose product and customer are in their dimensions.

        With ``with_attributes`` the product model and type and the customer
        segment come along from the lookups.
        """
        sales = self.sales.select(*S.SALE_COLUMNS)
        products = self.dim_product()
        customers = self.dim_customer().select("customer_id", "segment")
        if not with_attributes:
            return self.sales_of_known_products().join(
                customers.select("customer_id"), "customer_id", "left_semi"
            ).select(*S.SALE_COLUMNS)
        return (
            sales.join(products, "product_id")
            .join(customers, "customer_id")
            .select(*S.SALE_COLUMNS, "product_model", "product_type", "segment")
        )

    def sales_of_known_products(self) -> DataFrame:
        """Staged sales whose product is in its dimension, whoever bought it."""
        return self.sales.select(*S.SALE_COLUMNS).join(self.dim_product().select("product_id"), "product_id", "left_semi")

    def of_known_customers(self, rows: DataFrame, share: Column | None = None) -> DataFrame:
        """``rows`` whose customer is in the dimension, dealt evenly by customer, for tables
        with a row for most sales.

        A customer with very many rows is dealt over :data:`SHARES` tasks by ``share``, any
        number computed from a row.
        """
        # Ids are unique, so inner joins repeat no row. Spark would move semi joins before the dealing.
        customers = self.dim_customer().select("customer_id")
        if share is None:
            return spread(rows, "customer_id").join(customers, "customer_id").select(*rows.columns)
        keys = ["customer_id", "_share"]
        dealt = spread(rows.withColumn("_share", F.pmod(share, F.lit(SHARES)).cast("int")), *keys)
        each = customers.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
        return dealt.join(each, keys).select(*rows.columns)


def dim_channel(valid_sales: DataFrame) -> DataFrame:
    """Each distinct channel among valid sales with an id 1..n."""
    names = valid_sales.select(F.col("channel").alias("channel_name")).distinct()
    return small_dense_ids(names, "channel_id")


def dim_promotion(valid_sales: DataFrame) -> DataFrame:
    """Each distinct (promo_code, discount_percent) among valid sales with an
    id 1..n."""
    pairs = valid_sales.select("promo_code", "discount_percent").distinct()
    return small_dense_ids(pairs, "promo_id")


def dim_date(valid_sales: DataFrame, day_names: str = "padded") -> DataFrame:
    """One row per calendar day with a valid sale."""
    days = valid_sales.select(sale_date("time_stamp").alias("_day")).distinct()
    return days.select(calendar_columns(F.col("_day").cast("timestamp_ntz"), day_names))


def sale_members(valid_sales: DataFrame) -> DataFrame:
    """The distinct combinations of channel, promotion and day among valid sales, each with
    its number of ``sales``: all three dimensions come from this one pass. ``time_stamp``
    is the day's midnight."""
    return valid_sales.groupBy(
        "channel", "promo_code", "discount_percent", sale_date("time_stamp").cast("timestamp_ntz").alias("time_stamp")
    ).agg(F.count(F.lit(1)).alias("sales"))


def fact_sales(valid_sales: DataFrame, channels: DataFrame, promotions: DataFrame, start: int = 0) -> DataFrame:
    """One row per valid sale with its surrogate and dimension keys.

    ``date_id`` is computed from the timestamp rather than looked up. ``sales_id`` counts
    from ``start`` + 1 over the valid sales where they lie: they come from
    :func:`~starloom.session.written`, and each has its channel and promotion.
    """
    numbered = number_written(valid_sales, "sales_id", start)
    return (
        numbered.join(channels, numbered.channel == channels.channel_name)
        .join(promotions, ["promo_code", "discount_percent"])
        .select(
            "sales_id", "product_id", "customer_id",
            date_key("time_stamp").alias("date_id"),
            "channel_id", "promo_id",
            F.col("quantity").alias("product_quantity"),
            F.col("price").cast(S.MONEY).alias("product_price"),
        )
    )


@dataclass
class Star:
    """The five dimensions and the sales fact."""

    dim_channel: DataFrame
    dim_customer: DataFrame
    dim_date: DataFrame
    dim_promotion: DataFrame
    dim_product: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in S.STAR_TABLES}

    def enriched(self, *columns: str) -> DataFrame:
        """One wide row per fact row with ``columns`` (all of :data:`ENRICHED_COLUMNS` by
        default), joined only to the dimensions that hold them."""
        wanted = columns or ENRICHED_COLUMNS
        rows = self.fact_sales.withColumn("line_revenue", line_revenue("product_price", "product_quantity"))
        for key, dimension in (("product_id", self.dim_product), ("customer_id", self.dim_customer),
                               ("date_id", self.dim_date), ("channel_id", self.dim_channel),
                               ("promo_id", self.dim_promotion)):
            attributes = [c for c in dimension.columns if c in wanted and c != key]
            if attributes:
                rows = rows.join(dimension.select(key, *attributes), key)
        return rows.select(*wanted)


def build_star(staging: Staging, day_names: str = "padded", valid: DataFrame | None = None) -> Star:
    """The star over ``staging``. Products and customers are looked up once: the members of the
    small dimensions and the fact both come from the written valid sales. ``valid`` gives
    these when they are written already."""
    if valid is None:
        valid = written(staging.valid_sales(with_attributes=False), "valid")
    members = written(sale_members(valid), "members")
    channels, promotions = run_concurrently([
        lambda: written(dim_channel(members), "channels"), lambda: written(dim_promotion(members), "promotions")])
    return Star(
        dim_channel=channels,
        dim_customer=staging.dim_customer(),
        dim_date=dim_date(members, day_names),
        dim_promotion=promotions,
        dim_product=staging.dim_product(),
        fact_sales=fact_sales(valid, channels, promotions),
    )


def enriched_from_valid(valid_sales_with_attributes: DataFrame) -> DataFrame:
    """The enriched sales frame straight from valid sales with attributes."""
    v = valid_sales_with_attributes
    return v.select(
        "product_id", "product_model", "product_type", "customer_id", "segment",
        sale_date("time_stamp").alias("date"),
        F.year("time_stamp").cast("int").alias("calendar_year"),
        F.month("time_stamp").cast("int").alias("calendar_month"),
        weekday_indicator("time_stamp").alias("weekday_indicator"),
        F.col("channel").alias("channel_name"),
        "promo_code", "discount_percent",
        F.col("quantity").alias("product_quantity"),
        F.col("price").alias("product_price"),
        line_revenue("price", "quantity").alias("line_revenue"),
    )


def enriched_sales(staging: Staging) -> DataFrame:
    """Enriched sales from staging, without building surrogate keys."""
    return enriched_from_valid(staging.valid_sales(with_attributes=True))
