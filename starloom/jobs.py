"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``. Every
job reads the raw tables it needs, applies the staging rules and runs its
plan; no table passes through the driver (only small bounded values such as a
largest id or bucket boundaries). Jobs that write (staging, the star, exports,
streams) write below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.functions import cipher
from starloom.operators import generate as gen
from starloom.operators import quality as q
from starloom.operators import staging as stg
from starloom.operators import star as st
from starloom.operators.catalog import catalog_upsert as merge
from starloom.operators.catalog import price_changes
from starloom.operators.conform import conform_schema
from starloom.operators.keys import dense_ids
from starloom.operators.identity import resolve_customers as resolve
from starloom.plans import activity, adhoc, baskets, cube, history, visits
from starloom.plans import insights as ins
from starloom.plans import refresh as rf
from starloom.plans import reports as rp
from starloom.plans import serving
from starloom.session import new_work_dir, written
from starloom.sources import exchange as ex
from starloom.sources.tables import RawTables

# Report parameters.
REPORT_YEAR = 2025
SPEND_BOUNDS = (500, 2000, 10000, 50000)
TOP_N = 15
# Sales landed before this day are loaded at once, later ones by quarter.
HISTORY_UNTIL = dt.date(2025, 1, 1)


def staging_of(spark: SparkSession, data_dir: str) -> st.Staging:
    """The three staging tables defined lazily over the raw tables of ``data_dir``."""
    raw = RawTables(spark, data_dir)
    return st.Staging.from_raw(raw.sales_data, raw.customers, raw.catalog_docs)


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales with their product, customer, day, channel and promotion attributes."""
    return st.enriched_sales(staging_of(spark, data_dir))


def behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buying customer: segment, sale lines and total spend."""
    return rp.customer_behavior(enriched(spark, data_dir))


# Reports -------------------------------------------------------------------

def revenue_by_category(spark, data_dir):
    """Total revenue per product type, highest first."""
    return rp.revenue_by_category(enriched(spark, data_dir))


def category_revenue_quantity(spark, data_dir):
    """Revenue and units per product type, highest revenue first (the flagship report)."""
    return rp.category_revenue_quantity(enriched(spark, data_dir))


def monthly_category_revenue(spark, data_dir):
    """Revenue per calendar month and product type with the month's first day."""
    return rp.monthly_category_revenue(enriched(spark, data_dir))


def revenue_by_segment(spark, data_dir):
    """Total revenue per customer segment."""
    return rp.revenue_by_segment(enriched(spark, data_dir))


def customer_behavior(spark, data_dir):
    """Per buying customer: segment, number of sale lines and total spend."""
    return behavior(spark, data_dir)


def buyer_types(spark, data_dir):
    """Buying customers labelled One-Time, Repeat (2-5) or Loyal (6+) by sale lines."""
    return rp.buyer_types(behavior(spark, data_dir))


def buyer_type_distribution(spark, data_dir):
    """Number of buying customers per buyer tier, largest first."""
    return rp.buyer_type_distribution(behavior(spark, data_dir))


def segment_summary(spark, data_dir):
    """Per segment: mean spend and mean sale lines per buying customer, and their number."""
    return rp.segment_summary(behavior(spark, data_dir))


def revenue_by_channel(spark, data_dir):
    """Total revenue per sales channel (as written), highest first."""
    return rp.revenue_by_channel(enriched(spark, data_dir))


def revenue_by_promotion(spark, data_dir):
    """Total revenue per promotion code, percentages merged, 'None' included, highest first."""
    return rp.revenue_by_promotion(enriched(spark, data_dir))


def channel_promotion_impact(spark, data_dir):
    """Revenue and units per (channel, promotion code)."""
    return rp.channel_promotion_impact(enriched(spark, data_dir))


def top_products(spark, data_dir):
    """The 15 product model names with the highest revenue."""
    return rp.top_products(enriched(spark, data_dir), TOP_N)


def monthly_sales_for_year(spark, data_dir):
    """Revenue and units per month of the report year."""
    return rp.monthly_sales_for_year(enriched(spark, data_dir), REPORT_YEAR)


def promotions_by_orders(spark, data_dir):
    """Sale lines per promotion code other than 'None', largest first."""
    return rp.promotions_by_orders(enriched(spark, data_dir))


def product_revenue_vs_quantity(spark, data_dir):
    """Each sold product's revenue and units with its rank on each."""
    return rp.product_revenue_vs_quantity(enriched(spark, data_dir))


def best_sellers_by_channel(spark, data_dir):
    """Within each channel, every sold product's units, revenue and rank by units."""
    return rp.best_sellers_by_channel(enriched(spark, data_dir))


def category_growth(spark, data_dir):
    """Month-on-month revenue change per product type (gaps not bridged)."""
    return rp.category_growth(rp.monthly_category_revenue(enriched(spark, data_dir)))


def spending_tiers(spark, data_dir):
    """Buying customers and their revenue per band of total spend."""
    return rp.spending_tiers(behavior(spark, data_dir), SPEND_BOUNDS)


def product_revenue_concentration(spark, data_dir):
    """Each product's share of revenue and the cumulative share down the ranking."""
    return rp.product_revenue_concentration(enriched(spark, data_dir))


def customer_revenue_concentration(spark, data_dir):
    """Each buying customer's share of revenue and the cumulative share down the ranking."""
    return rp.customer_revenue_concentration(behavior(spark, data_dir))


def promotion_lift(spark, data_dir):
    """Mean units and revenue per sale line for each code, relative to 'None'."""
    return rp.promotion_lift(enriched(spark, data_dir))


def weekday_weekend_revenue(spark, data_dir):
    """Revenue, units, sale lines and sale days on weekdays versus weekend days."""
    return rp.weekday_weekend_revenue(enriched(spark, data_dir))


def daily_channel_revenue(spark, data_dir):
    """Revenue and sale lines per day and channel, for trend charts."""
    return rp.daily_channel_revenue(enriched(spark, data_dir))


def customer_cohorts(spark, data_dir):
    """Customers by month of first purchase: who returns, and what they spend, month by month."""
    return rp.customer_cohorts(enriched(spark, data_dir))


def promotion_cost(spark, data_dir):
    """What each promotion gives away against the list price in force at the sale."""
    staging = staging_of(spark, data_dir)
    return rp.promotion_cost(staging.valid_sales(with_attributes=False), staging.catalog,
                             RawTables(spark, data_dir).catalog_updates)


# Star members (lazy; the refresh job publishes them) --------------------------

def sales_enriched(spark, data_dir):
    """One wide row per fact row with all dimension attributes and line revenue."""
    return enriched(spark, data_dir)


def dim_channel(spark, data_dir):
    """The channel dimension: distinct channels of valid sales with ids 1..n."""
    return st.dim_channel(staging_of(spark, data_dir).valid_sales(with_attributes=False))


def dim_promotion(spark, data_dir):
    """The promotion dimension: distinct (code, percent) pairs of valid sales with ids 1..n."""
    return st.dim_promotion(staging_of(spark, data_dir).valid_sales(with_attributes=False))


def dim_date(spark, data_dir):
    """The date dimension: one row per day with a valid sale and its calendar attributes."""
    return st.dim_date(staging_of(spark, data_dir).valid_sales(with_attributes=False))


def dim_customer(spark, data_dir):
    """The customer dimension: one row per staged customer, buyers or not. Rows kept out,
    repeated ids among them, are written with their reason to ``customer_violations``."""
    customers = RawTables(spark, data_dir).customers
    rf.customer_rejects(customers).write.parquet(work_dir(spark, "dim_customer") + "/customer_violations")
    return stg.stage_customers(customers)


def dim_product(spark, data_dir):
    """The product dimension: staged products with model and type, without the list price."""
    return staging_of(spark, data_dir).dim_product()


def fact_sales(spark, data_dir):
    """The sales fact: one row per valid sale with its surrogate and dimension keys."""
    return st.build_star(staging_of(spark, data_dir)).fact_sales


# Work folders -----------------------------------------------------------------

def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run below ``spark.checkpoint.dir``."""
    return new_work_dir(spark, purpose)


def warehouse_for(spark: SparkSession, data_dir: str, purpose: str):
    """A new warehouse with staging loaded from ``data_dir``."""
    raw = RawTables(spark, data_dir)
    wh = rf.Warehouse(spark, work_dir(spark, purpose))
    rf.load_staging(wh, raw.sales_data, raw.customers, raw.catalog_docs)
    return wh, raw


# Conformance and quality ----------------------------------------------------------

def conform_sales_schema(spark, data_dir):
    """Sales cast to the staging types by column name, with a flag for values that do not fit."""
    return conform_schema(RawTables(spark, data_dir).sales_data, S.STAGED_SALES, fits_column="fits")


def assign_sale_ids(spark, data_dir):
    """Valid sales numbered 1..N, the same on every run and at any partitioning."""
    staging = staging_of(spark, data_dir)
    valid = staging.of_known_customers(staging.sales_of_known_products(), F.xxhash64("time_stamp", "product_id"))
    return dense_ids(valid.select(*S.SALE_COLUMNS), "sales_id")


def clean_customer_names(spark, data_dir):
    """Customers whose trimmed names are non-empty and only letters, carrying the trimmed names."""
    return q.clean_customer_names(RawTables(spark, data_dir).customers)


def check_sales_columns(spark, data_dir):
    """Rows breaking each sales column rule (not null, length, money range)."""
    return q.sales_column_violations(RawTables(spark, data_dir).sales_data)


def check_customer_columns(spark, data_dir):
    """Rows breaking each customer column rule (not null, length)."""
    return q.customer_column_violations(RawTables(spark, data_dir).customers)


def check_primary_keys(spark, data_dir):
    """Customer and product key values that are null or held by two or more rows."""
    raw = RawTables(spark, data_dir)
    return q.customer_and_catalog_key_violations(raw.customers, raw.catalog_docs)


def check_foreign_keys(spark, data_dir):
    """Product and customer ids used by staged sales but missing from their dimension."""
    staging = staging_of(spark, data_dir)
    return q.foreign_key_violations(
        staging.sales, {"product_id": staging.dim_product(), "customer_id": staging.dim_customer()})


def quarantine_bad_sales(spark, data_dir):
    """Classify raw sales, write the quarantined rows to their own table and
    return that table."""
    raw = RawTables(spark, data_dir)
    staging = staging_of(spark, data_dir)
    path = work_dir(spark, "quarantine") + "/quarantine_sales"
    stg.quarantine(raw.sales_data, staging.dim_product(), staging.dim_customer()).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine_summary(spark, data_dir):
    """Rows per quarantine reason (and valid rows), with their share and
    landing window."""
    staging = staging_of(spark, data_dir)
    classified = stg.classify_sales(RawTables(spark, data_dir).sales_data, staging.dim_product(),
                                    staging.dim_customer())
    return q.quarantine_summary(classified)


def check_sale_prices(spark, data_dir):
    """Staged sales whose price differs from the list price less the promotion percentage."""
    staging = staging_of(spark, data_dir)
    return q.sale_price_mismatches(staging.sales, staging.catalog)


def check_catalog_price_bands(spark, data_dir):
    """Products whose list price lies outside the band of their type."""
    return q.price_band_violations(staging_of(spark, data_dir).catalog)


def promo_code_variants(spark, data_dir):
    """Promotion codes seen at two or more percentages, with sales per pairing."""
    return q.promo_code_variants(staging_of(spark, data_dir).valid_sales(with_attributes=False))


def duplicate_sale_lines(spark, data_dir):
    """Sale lines that occur more than once with identical values."""
    return q.duplicate_lines(RawTables(spark, data_dir).sales_data)


def extract_catalog_documents(spark, data_dir):
    """The staged catalog: latest document per product, price text as money."""
    return staging_of(spark, data_dir).catalog


def legacy_dump_load(spark, data_dir):
    """The old five-column dump in the current layout, with whether its keys are known. The rows
    are offered to staging, which refuses them: they have no channel or promotion."""
    wh, raw = warehouse_for(spark, data_dir, "legacy")
    staged = wh.staged()
    mapped = stg.legacy_as_current(raw.legacy_sales, staged.catalog, staged.customers)
    try:
        rf.append_staged_sales(wh, mapped)
    except rf.StagingRefused as refusal:
        logging.getLogger(__name__).info("old sales dump: %s", refusal)
    return mapped


def catalog_upsert(spark, data_dir):
    """Merge the catalog updates into the staged catalog, write the merged
    catalog and return it."""
    raw = RawTables(spark, data_dir)
    merged = merge(staging_of(spark, data_dir).catalog, raw.catalog_updates)
    path = work_dir(spark, "catalog") + "/catalog"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def catalog_price_changes(spark, data_dir):
    """Old and new list price of each product whose latest update changes it."""
    return price_changes(staging_of(spark, data_dir).catalog, RawTables(spark, data_dir).catalog_updates)


def late_arrivals(spark, data_dir):
    """Per sale day: rows, rows landing more than a day late, and the longest delay."""
    return ins.late_arrivals(RawTables(spark, data_dir).sales_data)


# Exchange files -------------------------------------------------------------------

def csv_export_sales(spark, data_dir):
    """Export the eight source columns of sales as CSV and read them back."""
    path = work_dir(spark, "csv") + "/sales_data"
    ex.csv_export(RawTables(spark, data_dir).sales_data.select(*S.SALE_COLUMNS), path)
    return ex.csv_load(spark, path, S.SALES_EXCHANGE)


def json_export_catalog(spark, data_dir):
    """Export the staged catalog as JSON records and read them back."""
    path = work_dir(spark, "json") + "/catalog"
    ex.json_export(staging_of(spark, data_dir).catalog, path)
    return ex.json_load(spark, path, S.STAGED_CATALOG)


def snapshot_restore_table(spark, data_dir):
    """Sales snapshotted with its schema and restored from the snapshot alone."""
    path = work_dir(spark, "snapshot") + "/sales_data"
    ex.snapshot(RawTables(spark, data_dir).sales_data, path)
    return ex.restore(spark, path)


def result_records(spark, data_dir):
    """The revenue-by-category report rendered as one JSON object per row."""
    return ex.result_records(revenue_by_category(spark, data_dir))


# Pipeline ---------------------------------------------------------------------------

def load_staging(spark, data_dir):
    """Land the three staging tables as one batch; returns staged sales with their ids."""
    wh, _ = warehouse_for(spark, data_dir, "staging")
    return wh.staging.read("sales_data")


def refresh_star(spark, data_dir):
    """Land staging, build and publish the star with checks; returns each star table's row count."""
    wh, raw = warehouse_for(spark, data_dir, "star")
    rf.refresh_star(wh, raw.sales_data)
    return rf.star_row_counts(wh)


def full_refresh(spark, data_dir):
    """The whole job: staging, star, quarantine and both audit views; returns the audit counts."""
    raw = RawTables(spark, data_dir)
    wh = rf.Warehouse(spark, work_dir(spark, "warehouse"))
    return rf.full_refresh(wh, raw.sales_data, raw.customers, raw.catalog_docs)


def staging_info(spark, data_dir):
    """Row counts of the three staging tables, registered as ``staging_info``."""
    staging = staging_of(spark, data_dir)
    view = rf.audit_counts({"sales_data": staging.sales, "catalog": staging.catalog,
                            "customers": staging.customers})
    view.createOrReplaceTempView("staging_info")
    return view


def dim_modeling_info(spark, data_dir):
    """Row counts of the five dimensions and the fact, registered as
    ``dim_modeling_info``. The fact count is the number of valid sales."""
    staging = staging_of(spark, data_dir)
    members = written(st.sale_members(staging.valid_sales(with_attributes=False)), "members")
    facts = members.agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("row_count"))
    view = rf.audit_counts({
        "dim_channel": st.dim_channel(members), "dim_customer": staging.dim_customer(),
        "dim_date": st.dim_date(members), "dim_product": staging.dim_product(),
        "dim_promotion": st.dim_promotion(members),
    }).unionByName(facts.select(F.lit("fact_sales").alias("table_name"), "row_count"))
    view.createOrReplaceTempView("dim_modeling_info")
    return view


def declare_layers(spark, data_dir):
    """Declare both layers and their audit views, load them, and describe each column."""
    raw = RawTables(spark, data_dir)
    wh = rf.Warehouse(spark, work_dir(spark, "declared"))
    rf.declare_layers(spark, wh, replace=True)
    rf.publish_all(wh, raw.sales_data, raw.customers, raw.catalog_docs)
    return rf.describe_columns(wh)


def load_increments(spark, data_dir):
    """Land the sales history, then each later quarter, then rebuild the star; returns the
    table sizes after each step."""
    raw = RawTables(spark, data_dir)
    wh = rf.Warehouse(spark, work_dir(spark, "increments"))
    return rf.load_by_quarter(wh, raw.sales_data, raw.customers, raw.catalog_docs, HISTORY_UNTIL)


def serve_reports(spark, data_dir):
    """Publish the star once and answer five reports from it as ordered JSON records."""
    wh, _ = warehouse_for(spark, data_dir, "reports")
    rf.refresh_star(wh)
    return serving.serve_reports(wh.star(), wh.root + "/reports")


def build_replica_star(spark, data_dir):
    """Copy staging to a second warehouse, build a star there from the copy alone, with short
    day names, and return its sales with their attributes."""
    wh, _ = warehouse_for(spark, data_dir, "source")
    replica = rf.Warehouse(spark, work_dir(spark, "replica"), day_names="short")
    rf.replicate_staging(wh, replica)
    rf.refresh_star(replica)
    return replica.star().enriched("product_id", "customer_id", "date_id", "day_of_week", "weekday_indicator",
                                   "channel_name", "promo_code", "discount_percent", "product_quantity", "product_price")


def replicate_staging(spark, data_dir):
    """Copy the staging tables to a second location; returns each copy's shape."""
    wh, _ = warehouse_for(spark, data_dir, "replicate")
    return rf.replicate_staging(wh, rf.Warehouse(spark, work_dir(spark, "replica")))


def truncate_reload_staging(spark, data_dir):
    """Reload staging twice; returns each table's row count before and after the second load."""
    wh, raw = warehouse_for(spark, data_dir, "reload")
    return rf.truncate_reload(wh, raw.sales_data, raw.customers, raw.catalog_docs)


# Protection -------------------------------------------------------------------------

# Parameters of the customer email cipher.
EMAIL_SECRET = "fixture-key"
EMAIL_SALT = "fixture-salt"
EMAIL_IV = b"0123456789abcdef"


def encrypt_customer_emails(spark, data_dir):
    """Customer emails encrypted with AES-256-CBC under the configured key and IV, as Base64."""
    key = cipher.derive_key(EMAIL_SECRET, EMAIL_SALT)
    customers = RawTables(spark, data_dir).customers
    return customers.select("customer_id", cipher.encrypt(F.col("email"), key, EMAIL_IV).alias("email_cipher"))


def decrypt_customer_emails(spark, data_dir):
    """The encrypted emails decrypted back to text with the same key and IV."""
    key = cipher.derive_key(EMAIL_SECRET, EMAIL_SALT)
    encrypted = encrypt_customer_emails(spark, data_dir)
    return encrypted.select("customer_id", cipher.decrypt(F.col("email_cipher"), key, EMAIL_IV).alias("email"))


# Ad-hoc questions ---------------------------------------------------------------------

def screen_generated_sql(spark, data_dir):
    """Each generated SQL answer screened to one statement, accepted only if it is a SELECT."""
    return adhoc.screen(RawTables(spark, data_dir).ask_log)


def answer_questions(spark, data_dir):
    """Accepted generated statements run against a freshly published star, rows as JSON records."""
    wh, raw = warehouse_for(spark, data_dir, "ask")
    rf.refresh_star(wh)
    adhoc.create_layers(spark, wh)
    return adhoc.answer(spark, raw.ask_log, wh.root + "/answers")


# Generation -------------------------------------------------------------------------

GENERATOR_SEED = 20240101
GENERATED_SALES = 1_000_000
GENERATED_CUSTOMERS = 1000


def expand_product_models(spark, data_dir):
    """Product models expanded from the specification, numbered from 1000."""
    return gen.expand_product_models(RawTables(spark, data_dir).product_specs)


def generate_catalog(spark, data_dir):
    """A seeded catalog: the expanded models with a whole list price in their type's band."""
    models = gen.expand_product_models(RawTables(spark, data_dir).product_specs)
    return gen.generate_catalog(models, GENERATOR_SEED)


def generate_customers(spark, data_dir):
    """As many seeded customers as there are different ones in ``customers``."""
    n = RawTables(spark, data_dir).customers.agg(F.count_distinct("customer_id")).first()[0]
    return gen.generate_customers(spark, n, GENERATOR_SEED, domain="gmail.com")


def generate_transactions(spark, data_dir):
    """One million seeded sales against the staged catalog with consistent discounted prices."""
    return gen.generate_transactions(spark, staging_of(spark, data_dir).catalog, GENERATED_SALES,
                                     GENERATED_CUSTOMERS, dt.datetime(2026, 1, 1), GENERATOR_SEED)


# Insights ---------------------------------------------------------------------------

def approx_distinct_customers_by_month(spark, data_dir):
    """Estimated distinct buying customers per month (HyperLogLog++, 1% standard error)."""
    return ins.approx_distinct_customers_by_month(enriched(spark, data_dir))


def approx_sale_value_quantiles(spark, data_dir):
    """Approximate median, 90th and 99th percentile of line revenue per product type."""
    return ins.approx_sale_value_quantiles(enriched(spark, data_dir))


def customer_spend_clusters(spark, data_dir):
    """Buying customers in four k-means clusters of spend, sale lines and recency."""
    return ins.spend_clusters(enriched(spark, data_dir))


def category_revenue_forecast(spark, data_dir):
    """Next month's revenue per product type from a least-squares trend."""
    return ins.revenue_forecast(rp.monthly_category_revenue(enriched(spark, data_dir)))


# Customers, products and days in depth --------------------------------------

def valid_sales(spark, data_dir):
    """Staged sales of known products and customers."""
    return staging_of(spark, data_dir).valid_sales(with_attributes=False)


def products_bought_together(spark, data_dir):
    """Products that customers buy on the same day, and how much more often than chance."""
    return baskets.bought_together(valid_sales(spark, data_dir))


def catalog_history(spark, data_dir):
    """Every version of each product, when it was in force and what was sold under it."""
    staging = staging_of(spark, data_dir)
    return history.catalog_history(staging.catalog, RawTables(spark, data_dir).catalog_updates, staging.valid_sales(with_attributes=False))


def resolve_customers(spark, data_dir):
    """Customer records grouped by the person they describe."""
    return resolve(RawTables(spark, data_dir).customers)


def active_customers(spark, data_dir):
    """Estimated different buyers in the 1, 7, 28 and 90 days up to each day, from a stored
    daily summary."""
    return activity.active_customers(written(activity.daily_customers(valid_sales(spark, data_dir)), "daily-customers"))


def revenue_cube(spark, data_dir):
    """Revenue at every level of month, product type, segment, channel and promotion,
    written as a table."""
    return written(cube.revenue_cube(enriched(spark, data_dir)), "revenue-cube")


def shopping_visits(spark, data_dir):
    """Each customer's sales grouped into visits."""
    staging = staging_of(spark, data_dir)
    # Parts of visits are fewer than sales, so customers are looked up last.
    return visits.merge_visits(staging.of_known_customers(visits.visit_parts(staging.sales_of_known_products())))


def unusual_days(spark, data_dir):
    """Days whose revenue is far from what their weekday usually brings."""
    return activity.unusual_days(valid_sales(spark, data_dir))


def next_purchase(spark, data_dir):
    """How long it will be until each customer buys again."""
    staging = staging_of(spark, data_dir)
    return activity.next_purchase(staging.of_known_customers(staging.sales_of_known_products()))
