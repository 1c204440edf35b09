"""Reference SQL for the checks, staging extracts and audit views, written
independently of the DataFrame plans (DuckDB over the raw tables registered
as views under their names)."""

from __future__ import annotations

from starloom import schemas as S
from starloom.plans.reports_sql import _SPACE, with_staging


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _column_rule_counts(table: str, contract: S.Contract) -> str:
    parts = []
    for c in contract.not_null:
        parts.append(f"SELECT '{c}' AS column_name, 'not_null' AS rule, "
                     f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {table}")
    for c, n in contract.max_length.items():
        parts.append(f"SELECT '{c}', 'max_length', count(*) FILTER (WHERE length({c}) > {n}) FROM {table}")
    for c in contract.money_range:
        parts.append(f"SELECT '{c}', 'range', count(*) FILTER (WHERE abs({c}) >= 100000000) FROM {table}")
    return "\nUNION ALL\n".join(parts)


CONFORM_SALES_SCHEMA = """
SELECT product_id, customer_id, quantity, TRY_CAST(price AS DECIMAL(10,2)) AS price, time_stamp,
       channel, promo_code, discount_percent,
       NOT (price IS NOT NULL AND TRY_CAST(price AS DECIMAL(10,2)) IS NULL) AS fits
FROM sales_data
"""

CLEAN_CUSTOMER_NAMES = f"""
SELECT customer_id, fn AS first_name, ln AS last_name, email, segment FROM (
  SELECT *, {_trim('first_name')} AS fn, {_trim('last_name')} AS ln FROM customers) t
WHERE regexp_full_match(fn, '\\p{{L}}+') AND regexp_full_match(ln, '\\p{{L}}+')
"""

CHECK_SALES_COLUMNS = _column_rule_counts("sales_data", S.SALES_CONTRACT)

CHECK_CUSTOMER_COLUMNS = _column_rule_counts("customers", S.CUSTOMERS_CONTRACT)

CHECK_PRIMARY_KEYS = """
SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT customer_id, first_name, last_name, email, segment FROM customers) c
GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'catalog', product_id, count(*) FROM catalog_docs
GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
"""

CHECK_FOREIGN_KEYS = with_staging("""
SELECT 'product_id' AS fk_column, product_id AS key_value, count(*) AS row_count FROM staged_sales
WHERE product_id NOT IN (SELECT product_id FROM dim_product) GROUP BY product_id
UNION ALL
SELECT 'customer_id', customer_id, count(*) FROM staged_sales
WHERE customer_id NOT IN (SELECT customer_id FROM staged_customers) GROUP BY customer_id
""")

QUARANTINE_BAD_SALES = with_staging("""
SELECT product_id, customer_id, quantity, price, time_stamp, channel, promo_code, discount_percent,
       loaded_at, reason FROM (
  SELECT *, CASE
    WHEN product_id IS NULL OR customer_id IS NULL OR quantity IS NULL OR price IS NULL
         OR time_stamp IS NULL OR channel IS NULL OR promo_code IS NULL OR discount_percent IS NULL
      THEN 'null_value'
    WHEN length(channel) > 20 OR length(promo_code) > 20 THEN 'too_long'
    WHEN abs(price) >= 100000000 THEN 'out_of_range'
    WHEN product_id NOT IN (SELECT product_id FROM dim_product) THEN 'unknown_product'
    WHEN customer_id NOT IN (SELECT customer_id FROM staged_customers) THEN 'unknown_customer'
  END AS reason FROM sales_data) t
WHERE reason IS NOT NULL
""")

CHECK_SALE_PRICES = with_staging("""
SELECT * FROM (
  SELECT s.product_id, s.customer_id, s.time_stamp, s.discount_percent, s.price,
         c.product_price AS list_price,
         CAST(CAST(c.product_price * (100 - s.discount_percent) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2))
           AS expected_price
  FROM staged_sales s JOIN staged_catalog c ON s.product_id = c.product_id
  WHERE c.product_price IS NOT NULL) t
WHERE price <> expected_price
""")

CHECK_CATALOG_PRICE_BANDS = with_staging("""
SELECT product_id, product_type, product_price, band_low, band_high FROM (
  SELECT c.*, CAST(b.lo AS DECIMAL(10,2)) AS band_low, CAST(b.hi AS DECIMAL(10,2)) AS band_high
  FROM staged_catalog c JOIN (VALUES ('watches', 50, 400), ('tablets', 300, 800), ('laptops', 500, 2500),
                                     ('phones', 500, 1200)) b(t, lo, hi) ON c.product_type = b.t
  WHERE c.product_price IS NOT NULL) x
WHERE product_price < band_low OR product_price > band_high
""")

PROMO_CODE_VARIANTS = with_staging("""
SELECT promo_code, discount_percent, count(*) AS sales FROM valid_sales
WHERE promo_code IN (SELECT promo_code FROM valid_sales GROUP BY promo_code
                     HAVING count(DISTINCT discount_percent) >= 2)
GROUP BY promo_code, discount_percent
""")

DUPLICATE_SALE_LINES = """
SELECT product_id, customer_id, quantity, price, time_stamp, channel, promo_code, discount_percent,
       count(*) AS copies
FROM sales_data
GROUP BY product_id, customer_id, quantity, price, time_stamp, channel, promo_code, discount_percent
HAVING count(*) > 1
"""

EXTRACT_CATALOG_DOCUMENTS = with_staging("""
SELECT product_id, product_model, product_type, product_price FROM staged_catalog
""")

LEGACY_DUMP_LOAD = with_staging("""
SELECT product_id, customer_id, quantity, CAST(price AS DECIMAL(10,2)) AS price, time_stamp,
       CAST(NULL AS VARCHAR) AS channel, CAST(NULL AS VARCHAR) AS promo_code,
       CAST(NULL AS DECIMAL(5,2)) AS discount_percent,
       product_id IN (SELECT product_id FROM staged_catalog) AS product_known,
       customer_id IN (SELECT customer_id FROM staged_customers) AS customer_known
FROM legacy_sales
""")

CATALOG_UPSERT = with_staging(f"""
, incoming AS (
  SELECT product_id, product_model, product_type,
         TRY_CAST({_trim('product_price')} AS DECIMAL(10,2)) AS product_price
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, _id DESC) AS rn
        FROM catalog_updates) u
  WHERE rn = 1)
SELECT product_id, product_model, product_type, product_price FROM staged_catalog
WHERE product_id NOT IN (SELECT product_id FROM incoming)
UNION ALL
SELECT product_id, product_model, product_type, product_price FROM incoming
""".replace("\n, incoming", ", incoming", 1))

CATALOG_PRICE_CHANGES = with_staging(f"""
, latest AS (
  SELECT product_id, updated_at,
         TRY_CAST({_trim('product_price')} AS DECIMAL(10,2)) AS new_price
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, _id DESC) AS rn
        FROM catalog_updates) u
  WHERE rn = 1)
SELECT c.product_id, c.product_price AS old_price, l.new_price,
       CAST(l.new_price - c.product_price AS DECIMAL(11,2)) AS change,
       (CAST(l.new_price AS DOUBLE) - CAST(c.product_price AS DOUBLE)) / CAST(c.product_price AS DOUBLE)
         AS relative_change,
       l.updated_at
FROM staged_catalog c JOIN latest l ON c.product_id = l.product_id
WHERE c.product_price IS NOT NULL AND l.new_price IS NOT NULL AND c.product_price <> l.new_price
""".replace("\n, latest", ", latest", 1))

LATE_ARRIVALS = """
SELECT CAST(time_stamp AS DATE) AS sale_date, count(*) AS rows,
       count(*) FILTER (WHERE d > 86400) AS late_rows, max(d) AS max_delay_seconds
FROM (SELECT time_stamp,
             CAST(floor((epoch_us(loaded_at) - epoch_us(time_stamp)) / 1000000.0) AS BIGINT) AS d
      FROM sales_data WHERE time_stamp IS NOT NULL) t
GROUP BY CAST(time_stamp AS DATE)
"""

QUARANTINE_SUMMARY = with_staging("""
, classified AS (
  SELECT loaded_at, CASE
    WHEN product_id IS NULL OR customer_id IS NULL OR quantity IS NULL OR price IS NULL
         OR time_stamp IS NULL OR channel IS NULL OR promo_code IS NULL OR discount_percent IS NULL
      THEN 'null_value'
    WHEN length(channel) > 20 OR length(promo_code) > 20 THEN 'too_long'
    WHEN abs(price) >= 100000000 THEN 'out_of_range'
    WHEN product_id NOT IN (SELECT product_id FROM dim_product) THEN 'unknown_product'
    WHEN customer_id NOT IN (SELECT customer_id FROM staged_customers) THEN 'unknown_customer'
    ELSE 'valid' END AS reason
  FROM sales_data)
SELECT reason, count(*) AS rows, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM classified GROUP BY reason
""".replace("\n, classified", ", classified", 1))

STAGING_INFO = with_staging("""
SELECT 'sales_data' AS table_name, count(*) AS row_count FROM staged_sales
UNION ALL SELECT 'catalog', count(*) FROM staged_catalog
UNION ALL SELECT 'customers', count(*) FROM staged_customers
""")

DIM_MODELING_INFO = with_staging("""
SELECT 'dim_channel' AS table_name, count(DISTINCT channel) AS row_count FROM valid_sales
UNION ALL SELECT 'dim_customer', count(*) FROM staged_customers
UNION ALL SELECT 'dim_date', count(DISTINCT CAST(time_stamp AS DATE)) FROM valid_sales
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_promotion', count(*) FROM (SELECT DISTINCT promo_code, discount_percent FROM valid_sales) p
UNION ALL SELECT 'fact_sales', count(*) FROM valid_sales
""")

SCREEN_GENERATED_SQL = f"""
SELECT request_id, statement, coalesce(upper(statement) LIKE 'SELECT%', false) AS accepted FROM (
  SELECT request_id,
         CASE WHEN response_sql IS NOT NULL THEN
           {_trim("regexp_extract(" + _trim("replace(regexp_replace(response_sql, '```sql[ \\t\\r\\n]*', '', 'g'), '```', '')") + ", '^((?:[^;'']|''[^'']*(?:''|$))*)', 1)")} || ';'
         END AS statement
  FROM ask_log) t
"""

EXPAND_PRODUCT_MODELS = """
WITH fv AS (SELECT *, unnest(range(1, len(versions) + 1)) AS vpos FROM product_specs),
     fvs AS (SELECT *, unnest(range(1, len(suffixes) + 1)) AS spos FROM fv)
SELECT CAST(999 + row_number() OVER (ORDER BY category_pos, family_pos, vpos, spos) AS BIGINT) AS product_id,
       family || ' ' || versions[vpos] || suffixes[spos] AS product_model, category AS product_type
FROM fvs
"""

QUALITY_SQL = {
    "conform_sales_schema": CONFORM_SALES_SCHEMA,
    "clean_customer_names": CLEAN_CUSTOMER_NAMES,
    "check_sales_columns": CHECK_SALES_COLUMNS,
    "check_customer_columns": CHECK_CUSTOMER_COLUMNS,
    "check_primary_keys": CHECK_PRIMARY_KEYS,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "quarantine_bad_sales": QUARANTINE_BAD_SALES,
    "check_sale_prices": CHECK_SALE_PRICES,
    "check_catalog_price_bands": CHECK_CATALOG_PRICE_BANDS,
    "promo_code_variants": PROMO_CODE_VARIANTS,
    "duplicate_sale_lines": DUPLICATE_SALE_LINES,
    "extract_catalog_documents": EXTRACT_CATALOG_DOCUMENTS,
    "legacy_dump_load": LEGACY_DUMP_LOAD,
    "catalog_upsert": CATALOG_UPSERT,
    "late_arrivals": LATE_ARRIVALS,
    "catalog_price_changes": CATALOG_PRICE_CHANGES,
    "staging_info": STAGING_INFO,
    "quarantine_summary": QUARANTINE_SUMMARY,
    "dim_modeling_info": DIM_MODELING_INFO,
    "screen_generated_sql": SCREEN_GENERATED_SQL,
    "expand_product_models": EXPAND_PRODUCT_MODELS,
}
