"""Table contracts.

One contract per table drives the readers (declared schemas), the staging
casts, the column checks and the key checks. Parquet enforces none of these,
so the library checks them itself before publishing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RAW_MONEY = T.DecimalType(12, 2)
PERCENT = T.DecimalType(5, 2)

# Upper bound (exclusive) of |price| that fits decimal(10,2).
MONEY_LIMIT = 10**8

# Raw sales feed as landed.
RAW_SALES = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", RAW_MONEY),
        T.StructField("time_stamp", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("promo_code", T.StringType()),
        T.StructField("discount_percent", PERCENT),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

SALE_COLUMNS = [f.name for f in RAW_SALES.fields if f.name != "loaded_at"]

# The eight source columns as exchanged in CSV files.
SALES_EXCHANGE = T.StructType([f for f in RAW_SALES.fields if f.name != "loaded_at"])

# Staged sales, without the surrogate id.
STAGED_SALES = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", MONEY),
        T.StructField("time_stamp", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("promo_code", T.StringType()),
        T.StructField("discount_percent", PERCENT),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

CATALOG_DOCS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_model", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("product_price", T.StringType()),
    ]
)

CATALOG_UPDATES = T.StructType(
    CATALOG_DOCS.fields + [T.StructField("updated_at", T.TimestampNTZType())]
)

STAGED_CATALOG = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_model", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("product_price", MONEY),
    ]
)

PRODUCT_SPECS = T.StructType(
    [
        T.StructField("category_pos", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("family_pos", T.IntegerType()),
        T.StructField("family", T.StringType()),
        T.StructField("versions", T.ArrayType(T.StringType())),
        T.StructField("suffixes", T.ArrayType(T.StringType())),
    ]
)

LEGACY_SALES = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("price", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("time_stamp", T.TimestampNTZType()),
    ]
)

ASK_LOG = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("asked_at", T.TimestampNTZType()),
        T.StructField("question", T.StringType()),
        T.StructField("response_sql", T.StringType()),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_model", T.StringType()),
        T.StructField("product_type", T.StringType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("calendar_month", T.IntegerType()),
        T.StructField("calendar_year", T.IntegerType()),
        T.StructField("weekday_indicator", T.StringType()),
    ]
)

DIM_CHANNEL = T.StructType(
    [T.StructField("channel_id", T.IntegerType()), T.StructField("channel_name", T.StringType())]
)

DIM_PROMOTION = T.StructType(
    [
        T.StructField("promo_id", T.IntegerType()),
        T.StructField("promo_code", T.StringType()),
        T.StructField("discount_percent", PERCENT),
    ]
)

FACT_SALES = T.StructType(
    [
        T.StructField("sales_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("date_id", T.IntegerType()),
        T.StructField("channel_id", T.IntegerType()),
        T.StructField("promo_id", T.IntegerType()),
        T.StructField("product_quantity", T.IntegerType()),
        T.StructField("product_price", MONEY),
    ]
)


def with_field(schema: T.StructType, name: str, data_type) -> T.StructType:
    """A copy of ``schema`` with one more field (``StructType.add`` mutates)."""
    return T.StructType(list(schema.fields)).add(name, data_type)


@dataclass(frozen=True)
class Contract:
    """Declared rules of one table: schema, text length limits, non-null
    columns, money range columns and the primary key."""

    name: str
    schema: T.StructType
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    money_range: tuple[str, ...] = ()
    key: tuple[str, ...] = ()


SALES_CONTRACT = Contract(
    name="sales_data",
    schema=STAGED_SALES,
    not_null=tuple(SALE_COLUMNS),
    max_length={"channel": 20, "promo_code": 20},
    money_range=("price",),
)

CUSTOMERS_CONTRACT = Contract(
    name="customers",
    schema=CUSTOMERS,
    not_null=("customer_id", "first_name", "last_name", "email", "segment"),
    max_length={"first_name": 50, "last_name": 50, "email": 100, "segment": 20},
    key=("customer_id",),
)

CATALOG_CONTRACT = Contract(
    name="catalog",
    schema=STAGED_CATALOG,
    not_null=("product_id",),
    max_length={"product_model": 100, "product_type": 50},
    key=("product_id",),
)

DIM_PRODUCT_CONTRACT = Contract(
    name="dim_product",
    schema=DIM_PRODUCT,
    not_null=("product_id", "product_model", "product_type"),
    max_length={"product_model": 100, "product_type": 50},
    key=("product_id",),
)

# Published star tables in publication order (dimensions first).
STAR_TABLES = ("dim_channel", "dim_customer", "dim_date", "dim_promotion", "dim_product", "fact_sales")
STAGING_TABLES = ("sales_data", "customers", "catalog")

STAR_SCHEMAS = {
    "dim_channel": DIM_CHANNEL,
    "dim_customer": CUSTOMERS,
    "dim_date": DIM_DATE,
    "dim_promotion": DIM_PROMOTION,
    "dim_product": DIM_PRODUCT,
    "fact_sales": FACT_SALES,
}

# Columns that may be null in a published table; all others are required.
OPTIONAL_COLUMNS = {"catalog": ("product_model", "product_type", "product_price")}

STAGING_SCHEMAS = {
    "sales_data": T.StructType([T.StructField("id", T.LongType())] + STAGED_SALES.fields),
    "customers": CUSTOMERS,
    "catalog": STAGED_CATALOG,
}
