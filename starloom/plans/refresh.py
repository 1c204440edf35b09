"""The warehouse jobs: land staging, build and publish the star, audit.

Staging and analytics are :class:`~starloom.plans.warehouse.Layer`s below one
warehouse root. Each job writes its tables as one batch and commits it only
after the checks pass, so readers always see a complete, checked set.

Plan notes:

* Sales are judged once: each row is written to a work folder with the reason
  that keeps it out of the star, the rows of each reason in their own files.
  Staging, both quarantines, the small dimensions and the fact are taken from
  these files, so raw sales are read, and products and customers looked up,
  once for each load. It also cuts lineage, so a lost executor recomputes from
  the written files.
* The channel, promotion and day members are aggregated from valid sales in
  one pass and written before the fact; the fact build then joins dimensions
  derived from that small, measured table, so Spark's size threshold
  broadcasts them, and larger sides fall back to shuffled joins (with
  adaptive skew splitting).
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas as S
from starloom.operators import quality as q
from starloom.operators import staging as stg
from starloom.operators import star as st
from starloom.operators.keys import number_rows, number_written, small_dense_ids
from starloom.plans.warehouse import Commit, Layer
from starloom.session import run_concurrently, written

QUARANTINE_SCHEMA = S.with_field(S.RAW_SALES, "reason", "string")
CUSTOMER_REJECTS_SCHEMA = S.with_field(S.CUSTOMERS, "reason", "string")

ANALYTICS_SCHEMAS = dict(S.STAR_SCHEMAS)
ANALYTICS_SCHEMAS["quarantine_sales"] = QUARANTINE_SCHEMA
STAGING_LAYER_SCHEMAS = dict(S.STAGING_SCHEMAS)
STAGING_LAYER_SCHEMAS["quarantine_sales"] = QUARANTINE_SCHEMA
STAGING_LAYER_SCHEMAS["quarantine_customers"] = CUSTOMER_REJECTS_SCHEMA
# Landing times stay with staged sales, for rows that a later star has to quarantine.
LANDING_TIME = {"sales_data": T.StructType([S.RAW_SALES["loaded_at"]])}


class Warehouse:
    """The staging and analytics layers below ``root``. ``day_names`` is the style of the
    date dimension's day names: ``padded`` (nine characters) or ``short`` (three letters)."""

    def __init__(self, spark: SparkSession, root: str, day_names: str = "padded"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.day_names = day_names
        self.staging = Layer(spark, self.root, "staging", STAGING_LAYER_SCHEMAS, {"sales_data": "id"}, LANDING_TIME)
        self.analytics = Layer(spark, self.root, "analytics", ANALYTICS_SCHEMAS, {"fact_sales": "sales_id"})

    def staged(self, commit: Commit | None = None) -> st.Staging:
        """The staging tables as published, or as prepared in ``commit``."""
        return st.Staging(**{field: self.staging.read(table, commit) for field, table in (
            ("sales", "sales_data"), ("customers", "customers"), ("catalog", "catalog"))})

    def star(self) -> st.Star:
        return st.Star(**{name: self.analytics.read(name) for name in S.STAR_TABLES})


# Staging ---------------------------------------------------------------------

def customer_rejects(raw_customers: DataFrame) -> DataFrame:
    """Customer rows kept out of staging, with the reason: a broken column
    rule, or a customer_id held by two or more distinct valid rows."""
    ok = stg.passes_contract(S.CUSTOMERS_CONTRACT)
    broken = raw_customers.filter(~ok).withColumn("reason", F.lit("column_rule"))
    staged_ids = stg.stage_customers(raw_customers).select("customer_id")
    conflicting = (
        raw_customers.filter(ok).join(staged_ids, "customer_id", "left_anti")
        .withColumn("reason", F.lit("duplicate_key"))
    )
    return broken.unionByName(conflicting)


# Judged sales by their reason: those that enter the star, those kept out of it, and of the
# latter those kept out of staging too.
VALID = "reason IS NULL"
REJECTED = "reason IS NOT NULL"
UNSTAGED = "reason NOT IN ('unknown_product', 'unknown_customer')"
STAGED = "reason IS NULL OR reason IN ('unknown_product', 'unknown_customer')"


def _judged(sales: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """``sales`` with the first reason that keeps each out of the star, written once, each
    reason apart."""
    return written(stg.classify_sales(sales, dim_product, dim_customer), "judged", apart="reason")


def _landed_sales(judged: DataFrame, last_id: int = 0) -> dict[str, DataFrame]:
    """The staging tables of judged sales: those that pass the column checks, with ids after
    ``last_id``, and the others with their reason."""
    return {"sales_data": number_written(judged.where(STAGED), "id", last_id), "quarantine_sales": judged.where(UNSTAGED)}


def load_staging(warehouse: Warehouse, raw_sales: DataFrame, raw_customers: DataFrame,
                 catalog_docs: DataFrame) -> Commit:
    """Land the three staging tables as one full batch, replacing earlier
    contents. Sales get a dense id; rows failing the column checks are
    quarantined with their reason; the catalog drops the document id."""
    checked = written(raw_sales.withColumn("reason", stg.sales_failure_reason()), "checked", apart="reason")
    return warehouse.staging.commit(_prepare_staging(
        warehouse, checked, raw_customers, stg.stage_customers(raw_customers), stg.stage_catalog(catalog_docs)))


def _prepare_staging(warehouse: Warehouse, judged: DataFrame, raw_customers: DataFrame, customers: DataFrame,
                     catalog: DataFrame) -> Commit:
    tables = _landed_sales(judged) | {
        "customers": customers, "catalog": catalog, "quarantine_customers": customer_rejects(raw_customers)}
    return warehouse.staging.prepare(tables, full=True, checks=[_staging_key_check])


def _repeated_numbers(rows: DataFrame, key: str) -> DataFrame:
    """Ranges of a numbered key with a null or repeated value. Each range is one bitmap, so
    one bit per row is shuffled."""
    return rows.groupBy(F.bitmap_bucket_number(key)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(key))).alias("ids"),
    ).filter("rows != ids")


def _duplicate_keys(layer: Layer, pending: Commit, keys: dict[str, str]) -> DataFrame:
    """Tables whose key is null or repeated, in one job over all tables."""
    parts = []
    for table, key in keys.items():
        rows = layer.read(table, pending)
        bad = _repeated_numbers(rows, key) if table in layer.ids else rows.groupBy(key).count().filter(
            (F.col("count") > 1) | F.col(key).isNull())
        parts.append(bad.select(F.lit(table).alias("table_name")))
    return reduce(DataFrame.unionByName, parts)


def _key_problems(layer: Layer, pending: Commit, keys: dict[str, str]) -> list[str]:
    bad = sorted({r["table_name"] for r in _duplicate_keys(layer, pending, keys).distinct().collect()})
    return [f"{table}: key {keys[table]} is null or not unique" for table in bad]


def _staging_key_check(layer: Layer, pending: Commit) -> list[str]:
    return _key_problems(layer, pending, {"customers": "customer_id", "catalog": "product_id", "sales_data": "id"})


class StagingRefused(ValueError):
    """Raised when rows offered for staging break the column checks."""


def append_staged_sales(warehouse: Warehouse, rows: DataFrame) -> Commit:
    """Append sale rows (the eight source columns) to staging sales as one
    batch, ids continuing after the largest. The whole batch is refused when
    any row breaks a sales column check (for example rows of the old dump
    layout, which have no channel or promotion)."""
    offered = rows.select(*S.SALE_COLUMNS, F.lit(None).alias("loaded_at"))
    if offered.filter(~stg.sales_pass_checks()).limit(1).count():
        raise StagingRefused("rows break the sales column checks; nothing was appended")
    numbered = number_rows(stg.stage_sales(offered, keep_loaded_at=True), "id", warehouse.staging.largest_id("sales_data"))
    return warehouse.staging.publish({"sales_data": numbered}, full=False)


# Star ------------------------------------------------------------------------

STAR_KEYS = {
    "dim_channel": "channel_id", "dim_customer": "customer_id", "dim_date": "date_id",
    "dim_promotion": "promo_id", "dim_product": "product_id", "fact_sales": "sales_id",
}


def _star_key_check(layer: Layer, pending: Commit) -> list[str]:
    """Primary keys unique and not null in the tables of the new batch."""
    written = {table: key for table, key in STAR_KEYS.items() if pending.batch in pending.parts[table]}
    return _key_problems(layer, pending, written)


def _star_fk_check(layer: Layer, pending: Commit) -> list[str]:
    """Every fact key in its dimension."""
    problems = []
    fact = layer.read("fact_sales", pending)
    fks = {
        "product_id": layer.read("dim_product", pending),
        "customer_id": layer.read("dim_customer", pending),
        "date_id": layer.read("dim_date", pending),
        "channel_id": layer.read("dim_channel", pending),
        "promo_id": layer.read("dim_promotion", pending),
    }
    # Each key is one stored column, which is read and counted on its own.
    missing = reduce(DataFrame.unionByName, [
        q.foreign_key_violations(fact, {fk: dimension}) for fk, dimension in fks.items()]).limit(1).count()
    if missing:
        problems.append("fact_sales: foreign keys without dimension rows")
    return problems


STAR_CHECKS = [_star_key_check, _star_fk_check]


def _increment_check(layer: Layer, pending: Commit) -> list[str]:
    """The star's checks, with only the new rows of the fact: their ids start
    after the largest earlier one, and members never leave their dimension."""
    increment = pending.increment_of("fact_sales")
    return _star_key_check(layer, increment) + _star_fk_check(layer, increment)


def refresh_star(warehouse: Warehouse, raw_sales: DataFrame | None = None) -> Commit:
    """Build the star from the published staging tables and publish all six
    tables (plus the quarantined sales) as one full batch.

    The channel, promotion and date members come from one aggregation over the
    valid sales (partial, so it shrinks to the distinct combinations before
    the shuffle), written once; the three dimensions are derived from that
    small table, and the fact joins dimensions whose sizes the planner knows.

    Every row that does not become a fact row is quarantined with the first reason it
    fails and its landing time, from ``raw_sales`` or else from staging alone.
    """
    staging = warehouse.staged()
    products, customers = staging.dim_product(), staging.dim_customer()
    judged = _judged(warehouse.staging.read_detailed("sales_data"), products, customers)
    if raw_sales is None:
        rejects = warehouse.staging.read("quarantine_sales").unionByName(judged.where(REJECTED))
    else:
        rejects = stg.quarantine(raw_sales, products, customers)
    return warehouse.analytics.commit(_prepare_star(warehouse, staging, judged.where(VALID), rejects))


def _prepare_star(warehouse: Warehouse, staging: st.Staging, valid: DataFrame, rejects: DataFrame) -> Commit:
    tables = st.build_star(staging, warehouse.day_names, valid).tables() | {"quarantine_sales": rejects}
    return warehouse.analytics.prepare(tables, full=True, checks=STAR_CHECKS)


def publish_all(warehouse: Warehouse, raw_sales: DataFrame, raw_customers: DataFrame,
                catalog_docs: DataFrame) -> Commit:
    """Land staging and build the star from it. Both are written and checked before either
    is committed, so a refused load changes neither."""
    customers, catalog = run_concurrently([
        lambda: written(stg.stage_customers(raw_customers), "customers"),
        lambda: written(stg.stage_catalog(catalog_docs), "catalog")])
    judged = _judged(raw_sales, stg.product_dimension(catalog), customers)
    landed = _prepare_staging(warehouse, judged, raw_customers, customers, catalog)
    star = _prepare_star(warehouse, warehouse.staged(landed), judged.where(VALID), judged.where(REJECTED))
    warehouse.staging.commit(landed)
    return warehouse.analytics.commit(star)


def star_row_counts(warehouse: Warehouse) -> DataFrame:
    """Row count of each published star table (the modelling audit view)."""
    return audit_counts({name: warehouse.analytics.read(name) for name in S.STAR_TABLES})


def staging_row_counts(warehouse: Warehouse) -> DataFrame:
    return audit_counts({name: warehouse.staging.read(name) for name in S.STAGING_TABLES})


def audit_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table; an empty table shows 0."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def full_refresh(warehouse: Warehouse, raw_sales: DataFrame, raw_customers: DataFrame,
                 catalog_docs: DataFrame) -> DataFrame:
    """Read → stage → publish the star; returns the audit row counts of both
    layers and registers them as the views ``staging_info`` and
    ``dim_modeling_info``. A rerun replaces every table (new full batches)."""
    publish_all(warehouse, raw_sales, raw_customers, catalog_docs)
    staging_counts = staging_row_counts(warehouse)
    star_counts = star_row_counts(warehouse)
    staging_counts.createOrReplaceTempView("staging_info")
    star_counts.createOrReplaceTempView("dim_modeling_info")
    return staging_counts.select(F.lit("staging").alias("layer"), "table_name", "row_count").unionByName(
        star_counts.select(F.lit("analytics").alias("layer"), "table_name", "row_count")
    )


# Replication -----------------------------------------------------------------

def replicate_staging(warehouse: Warehouse, target: Warehouse) -> DataFrame:
    """Copy the published staging tables, ids and quarantine included, to the staging layer
    of ``target``, replacing what it holds; returns each copy's shape read back. A star can
    be built there with :func:`refresh_star`."""
    target.staging.publish({name: warehouse.staging.read_detailed(name) for name in STAGING_LAYER_SCHEMAS}, full=True,
                           checks=[_staging_key_check])
    copies = {name: target.staging.read(name) for name in S.STAGING_TABLES}
    widths = F.create_map(*[F.lit(x) for name, copy in copies.items() for x in (name, len(copy.columns))])
    return audit_counts(copies).withColumn("column_count", widths[F.col("table_name")])


def truncate_reload(warehouse: Warehouse, raw_sales: DataFrame, raw_customers: DataFrame,
                    catalog_docs: DataFrame) -> DataFrame:
    """Reload staging with a full batch and report each table's row count
    before and after. The table definitions are those declared; until the new
    batch commits, readers keep seeing the old rows."""
    before = {name: warehouse.staging.count(name) for name in S.STAGING_TABLES}
    load_staging(warehouse, raw_sales, raw_customers, catalog_docs)
    after = staging_row_counts(warehouse)
    rows_before = warehouse.spark.createDataFrame(list(before.items()), "table_name string, rows_before bigint")
    return rows_before.join(after.withColumnRenamed("row_count", "rows_after"), "table_name").select(
        "table_name", "rows_before", "rows_after")


# Incremental append -------------------------------------------------------------

def _new_members(current: DataFrame, candidates: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Members of ``candidates`` absent from ``current``, numbered after the
    largest existing id."""
    fresh = candidates.join(current.select(*keys), keys, "left_anti")
    start = current.agg(F.max(id_col)).first()[0] or 0
    numbered = small_dense_ids(fresh, "_n")
    return numbered.select((F.lit(start) + F.col("_n")).cast("int").alias(id_col), *keys)


def append_sales(warehouse: Warehouse, new_raw_sales: DataFrame) -> Commit:
    """Add newly landed sales to staging and to the published star without
    rebuilding either or reading earlier sales.

    Rows that pass the staging rules are staged; those that also find their
    product and customer in the published dimensions become facts. Only unseen
    channels, promotions and days are added; existing ids never change, and new
    ones follow the largest. All other rows join the quarantine with their reason.

    Both batches are written and checked before either is committed, staging
    first: a run stopped between the two commits leaves staged sales that the
    next :func:`refresh_star` brings into the star.
    """
    star = warehouse.star()
    judged = _judged(new_raw_sales, star.dim_product, star.dim_customer)
    valid = judged.where(VALID)
    landed = warehouse.staging.prepare(
        _landed_sales(judged, warehouse.staging.largest_id("sales_data")), full=False)

    members = written(st.sale_members(valid), "members")
    channels = members.select(F.col("channel").alias("channel_name")).distinct()
    promotions = members.select("promo_code", "discount_percent").distinct()
    new_channels, new_promotions = run_concurrently([
        lambda: written(_new_members(star.dim_channel, channels, ["channel_name"], "channel_id")),
        lambda: written(_new_members(
            star.dim_promotion, promotions, ["promo_code", "discount_percent"], "promo_id")),
    ])
    days = st.dim_date(members, warehouse.day_names)
    fact = st.fact_sales(valid, star.dim_channel.unionByName(new_channels),
                         star.dim_promotion.unionByName(new_promotions), warehouse.analytics.largest_id("fact_sales"))
    published = warehouse.analytics.prepare({
        "dim_channel": new_channels,
        "dim_promotion": new_promotions,
        "dim_date": days.join(star.dim_date.select("date_id"), "date_id", "left_anti"),
        "fact_sales": fact,
        "quarantine_sales": judged.where(REJECTED),
    }, full=False, checks=[_increment_check])
    warehouse.staging.commit(landed)
    return warehouse.analytics.commit(published)


def star_sales_view(star: st.Star) -> DataFrame:
    """The fact with natural keys: one row per sale with product, customer,
    day key, channel name, promotion code and percent, quantity and price."""
    f = star.fact_sales
    return (
        f.join(star.dim_channel, "channel_id")
        .join(star.dim_promotion, "promo_id")
        .select("product_id", "customer_id", "date_id", "channel_name", "promo_code", "discount_percent",
                "product_quantity", "product_price")
    )


def declare_layers(spark: SparkSession, warehouse: Warehouse, replace: bool = False, prefix: str = "") -> None:
    """Declare the namespaces ``staging`` and ``analytics`` in the session catalog, with one
    view per table, and the audit views ``staging_info`` and ``dim_modeling_info``.

    This can be done before any load: the tables are then empty. Views follow every later
    load of ``warehouse``. Existing views are kept until then unless ``replace`` is set.
    ``prefix`` precedes all four names, so that several warehouses can be declared in one
    session.
    """
    for layer, names, audit in ((warehouse.staging, S.STAGING_TABLES, "staging_info"),
                                (warehouse.analytics, S.STAR_TABLES, "dim_modeling_info")):
        database = prefix + layer.path.rsplit("/", 1)[-1]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{warehouse.root}/_catalog/{database}'")
        layer.head(refresh=True)
        _declare_tables(layer, database, names, replace)
        layer.after_commit = partial(_declare_tables, layer, database, names, True)
        counts = " UNION ALL ".join(
            f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {database}.{name}" for name in names)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {prefix}{audit} AS {counts}")


def _declare_tables(layer: Layer, database: str, names: tuple[str, ...], replace: bool) -> None:
    """One view per table over its committed batches, or an empty one before the first."""
    verb = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW IF NOT EXISTS"
    head = layer.head()
    for name in names:
        fields = layer.schemas[name].fields
        if head is not None and head.parts[name]:
            columns = ", ".join(f"`{f.name}`" for f in fields)
            rows = (f"SELECT {columns} FROM parquet.`{layer.table_path(name)}` "
                    f"WHERE batch IN ({', '.join(map(str, head.parts[name]))})")
        else:
            columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
            rows = f"SELECT {columns} WHERE false"
        layer.spark.sql(f"{verb} {database}.{name} AS {rows}")


def _value_counts(rows: DataFrame, column: str, numbered: bool) -> DataFrame:
    """One row with the number of rows, nulls and different values of a column. Values are
    grouped as they are stored; those of a ``numbered`` key take one bit each."""
    nulls = F.count_if(F.col(column).isNull())
    if numbered:
        groups = rows.groupBy(F.bitmap_bucket_number(column)).agg(
            F.count(F.lit(1)).alias("n"), nulls.alias("nulls"),
            F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(column))).alias("values"))
    else:
        groups = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).select(
            "n", F.when(F.col(column).isNull(), F.col("n")).alias("nulls"), F.col(column).isNotNull().cast("bigint").alias("values"))
    return groups.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (
        ("n", "row_count"), ("nulls", "null_count"), ("values", "distinct_count"))])


def describe_columns(warehouse: Warehouse) -> DataFrame:
    """Each column of the nine published tables: its declaration, and the table's rows, the
    column's nulls and its different values."""
    keys = ["layer", "table_name", "column_name"]
    declared, found = [], []
    for label, layer, names in (("staging", warehouse.staging, S.STAGING_TABLES),
                                ("analytics", warehouse.analytics, S.STAR_TABLES)):
        for name in names:
            rows = layer.read(name)
            for i, f in enumerate(layer.schemas[name].fields, 1):
                declared.append((label, name, f.name, i, f.dataType.simpleString(), f.name in S.OPTIONAL_COLUMNS.get(name, ())))
                found.append(_value_counts(rows, f.name, layer.ids.get(name) == f.name).select(
                    *[F.lit(x).alias(k) for k, x in zip(keys, (label, name, f.name))], "*"))
    columns = warehouse.spark.createDataFrame(
        declared, "layer string, table_name string, column_name string, position int, data_type string, nullable boolean")
    return columns.join(reduce(DataFrame.unionByName, found), keys)


# Landing in increments --------------------------------------------------------------

def load_by_quarter(warehouse: Warehouse, raw_sales: DataFrame, raw_customers: DataFrame, catalog_docs: DataFrame,
                    history_until: dt.date) -> DataFrame:
    """Land all sales from before ``history_until`` with the customers and products, then append
    each later calendar quarter, and rebuild the star from staging at last.

    Returns one row per step with the rows it landed and the total rows of staging, quarantine
    and fact, read back after it. Sales without a landing time count as history.
    """
    later = F.col("loaded_at") >= F.lit(history_until).cast("timestamp_ntz")
    quarter = F.when(later, F.trunc(F.to_date("loaded_at"), "quarter"))
    # One row per quarter, and one for the history.
    sizes = {r.quarter: r["count"] for r in raw_sales.groupBy(quarter.alias("quarter")).count().collect()}
    history_rows = sizes.pop(None, 0)
    # Dealt once, so that each load reads its own rows only, however many quarters there are.
    quarters = written(raw_sales.where(later).withColumn("quarter", quarter), "quarters", apart="quarter")
    steps = []

    def record(kind: str, rows: int) -> None:
        steps.append((len(steps), kind, rows, warehouse.staging.count("sales_data"),
                      warehouse.analytics.count("quarantine_sales"), warehouse.analytics.count("fact_sales")))

    publish_all(warehouse, raw_sales.where(~F.coalesce(later, F.lit(False))), raw_customers, catalog_docs)
    record("initial", history_rows)
    for first_day in sorted(sizes):
        append_sales(warehouse, quarters.where(F.col("quarter") == F.lit(first_day)).drop("quarter"))
        record("append", sizes[first_day])
    refresh_star(warehouse)
    record("rebuild", 0)
    return warehouse.spark.createDataFrame(
        steps, "load_no int, kind string, landed_rows bigint, staging_rows bigint, quarantine_rows bigint, fact_rows bigint")
