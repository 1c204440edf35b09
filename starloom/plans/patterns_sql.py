"""Reference SQL for baskets, product history, visits, the revenue cube and unusual days,
written independently of the DataFrame plans. See ``reports_sql`` for how it is used."""

from __future__ import annotations

from starloom.plans.reports_sql import with_staging

PRODUCTS_BOUGHT_TOGETHER = with_staging("""
SELECT product_id, with_product_id, baskets, baskets / own AS confidence, (baskets / own) / (other / total) AS lift
FROM (
  SELECT a.product_id, b.product_id AS with_product_id, count(*) AS baskets
  FROM (SELECT DISTINCT customer_id, date, product_id FROM sales) a
  JOIN (SELECT DISTINCT customer_id, date, product_id FROM sales) b
    ON a.customer_id = b.customer_id AND a.date = b.date AND a.product_id <> b.product_id
  GROUP BY ALL HAVING count(*) >= 3)
JOIN (SELECT product_id, count(DISTINCT (customer_id, date)) AS own FROM sales GROUP BY ALL) USING (product_id)
JOIN (SELECT product_id AS with_product_id, count(DISTINCT (customer_id, date)) AS other FROM sales GROUP BY ALL) USING (with_product_id)
CROSS JOIN (SELECT count(DISTINCT (customer_id, date)) AS total FROM sales)
""")

_PRICE = r"TRY_CAST(regexp_replace(product_price, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DECIMAL(10,2))"

# All columns but the key, which is unique and otherwise open.
CATALOG_HISTORY = with_staging(f"""
SELECT v.product_id, version_no, product_model, product_type, product_price, valid_from, valid_to,
       count(s.product_id) AS sales, coalesce(sum(s.price * s.quantity), 0) AS total_revenue
FROM (
  SELECT *, row_number() OVER w AS version_no, lead(valid_from) OVER w AS valid_to
  FROM (
    SELECT *, row_number() OVER o = 1 OR lag(product_model) OVER o IS DISTINCT FROM product_model
      OR lag(product_type) OVER o IS DISTINCT FROM product_type OR lag(product_price) OVER o IS DISTINCT FROM product_price AS changed
    FROM (
      SELECT product_id, product_model, product_type, product_price, NULL::TIMESTAMP AS valid_from FROM staged_catalog
      UNION ALL
      SELECT product_id, product_model, product_type, {_PRICE}, updated_at
      FROM (SELECT *, row_number() OVER (PARTITION BY product_id, updated_at ORDER BY _id DESC) AS place FROM catalog_updates)
      WHERE place = 1)
    WINDOW o AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST))
  WHERE changed
  WINDOW w AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)) v
LEFT JOIN valid_sales s ON s.product_id = v.product_id AND (valid_from IS NULL OR s.time_stamp >= valid_from)
  AND (valid_to IS NULL OR s.time_stamp < valid_to)
GROUP BY ALL
""")

REVENUE_CUBE = with_staging("""
SELECT date_trunc('month', date)::DATE AS period, product_type, segment, channel_name, promo_code,
       sum(line_revenue) AS total_revenue, sum(product_quantity) AS total_quantity, count(*) AS sales, count(DISTINCT customer_id) AS customers
FROM sales
GROUP BY CUBE (date_trunc('month', date)::DATE, product_type, segment, channel_name, promo_code)
HAVING count(*) > 0
""")

SHOPPING_VISITS = with_staging("""
SELECT customer_id, min(time_stamp) AS visit_start, max(time_stamp) AS visit_end, count(*) AS sales,
       count(DISTINCT product_id) AS products, sum(price * quantity) AS total_revenue
FROM (
  SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY time_stamp) AS visit
  FROM (
    SELECT *, CASE WHEN time_stamp > lag(time_stamp) OVER (PARTITION BY customer_id ORDER BY time_stamp) + INTERVAL 30 MINUTES
              THEN 1 ELSE 0 END AS starts
    FROM valid_sales))
GROUP BY customer_id, visit
""")

UNUSUAL_DAYS = with_staging(""",
days AS (
  SELECT date, coalesce(revenue, 0) AS total_revenue
  FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM sales)
  LEFT JOIN (SELECT date, sum(line_revenue) AS revenue FROM sales GROUP BY date) USING (date))
SELECT date, total_revenue, expected_revenue, spread, score, coalesce(abs(score) > 5, total_revenue <> expected_revenue) AS unusual
FROM (
  SELECT *, CASE WHEN spread <> 0 THEN (total_revenue - expected_revenue)::DOUBLE / (1.4826 * spread::DOUBLE) END AS score
  FROM (
    SELECT date, total_revenue, expected_revenue, list_sort(list_transform(earlier, lambda r: abs(r - expected_revenue)))[7] AS spread
    FROM (
      SELECT *, list_sort(earlier)[7] AS expected_revenue
      FROM (
        SELECT d.date, d.total_revenue, list(e.total_revenue) AS earlier
        FROM days d JOIN days e ON e.date < d.date AND e.date >= d.date - 91 AND dayofweek(e.date) = dayofweek(d.date)
        GROUP BY ALL)
      WHERE len(earlier) = 13)))
""")

SIGNUP_TO_PURCHASE = """
SELECT s.event_id, s.user_id, s.ts AS signup_at, min(p.ts) AS purchase_at
FROM (SELECT DISTINCT * FROM events WHERE event_type = 'signup' AND ts IS NOT NULL AND user_id IS NOT NULL) s
LEFT JOIN events p ON p.event_type = 'purchase' AND p.user_id = s.user_id AND p.ts > s.ts AND p.ts <= s.ts + INTERVAL 24 HOURS
GROUP BY s.event_id, s.user_id, s.ts, s.value, s.props
"""

PATTERNS_SQL = {
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "catalog_history": CATALOG_HISTORY,
    "revenue_cube": REVENUE_CUBE,
    "shopping_visits": SHOPPING_VISITS,
    "unusual_days": UNUSUAL_DAYS,
}
