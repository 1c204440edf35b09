"""Reference SQL for the reports, written independently of the DataFrame plans.

Each constant is one DuckDB query over the raw tables registered as views
under their names (``sales_data``, ``customers``, ``catalog_docs``). The tests
run them and compare with the DataFrame plans. The shared prefix restates the
staging rules and the valid-sale definition in plain SQL.
"""

from __future__ import annotations

# White space removed from the ends of price text and names.
_SPACE = r"[\s\x0B\x{1C}-\x{1F}\x{85}\p{Z}]"

STAGING_CTES = rf"""
staged_sales AS (
  SELECT CAST(product_id AS BIGINT) AS product_id, CAST(customer_id AS BIGINT) AS customer_id,
         CAST(quantity AS INTEGER) AS quantity, CAST(price AS DECIMAL(10,2)) AS price,
         time_stamp, channel, promo_code, CAST(discount_percent AS DECIMAL(5,2)) AS discount_percent
  FROM sales_data
  WHERE product_id IS NOT NULL AND customer_id IS NOT NULL AND quantity IS NOT NULL
    AND price IS NOT NULL AND time_stamp IS NOT NULL AND channel IS NOT NULL
    AND promo_code IS NOT NULL AND discount_percent IS NOT NULL
    AND length(channel) <= 20 AND length(promo_code) <= 20 AND abs(price) < 100000000
),
staged_customers AS (
  SELECT customer_id, first_name, last_name, email, segment FROM (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM (
      SELECT DISTINCT customer_id, first_name, last_name, email, segment FROM customers
      WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
        AND email IS NOT NULL AND segment IS NOT NULL
        AND length(first_name) <= 50 AND length(last_name) <= 50
        AND length(email) <= 100 AND length(segment) <= 20) d) c
  WHERE n = 1
),
staged_catalog AS (
  SELECT product_id, product_model, product_type,
         TRY_CAST(regexp_replace(product_price, '^{_SPACE}+|{_SPACE}+$', '', 'g')
                  AS DECIMAL(10,2)) AS product_price
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _id DESC) AS rn
        FROM catalog_docs WHERE product_id IS NOT NULL) d
  WHERE rn = 1
),
dim_product AS (
  SELECT product_id, product_model, product_type FROM staged_catalog
  WHERE product_model IS NOT NULL AND product_type IS NOT NULL
    AND length(product_model) <= 100 AND length(product_type) <= 50
),
valid_sales AS (
  SELECT s.* FROM staged_sales s
  WHERE s.product_id IN (SELECT product_id FROM dim_product)
    AND s.customer_id IN (SELECT customer_id FROM staged_customers)
),
sales AS (
  SELECT s.product_id, p.product_model, p.product_type, s.customer_id, c.segment,
         CAST(s.time_stamp AS DATE) AS date,
         CAST(year(s.time_stamp) AS INTEGER) AS calendar_year,
         CAST(month(s.time_stamp) AS INTEGER) AS calendar_month,
         CASE WHEN dayofweek(s.time_stamp) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS weekday_indicator,
         s.channel AS channel_name, s.promo_code, s.discount_percent,
         s.quantity AS product_quantity, s.price AS product_price,
         CAST(s.price * s.quantity AS DECIMAL(21,2)) AS line_revenue
  FROM valid_sales s JOIN dim_product p ON s.product_id = p.product_id
  JOIN staged_customers c ON s.customer_id = c.customer_id
),
behavior AS (
  SELECT customer_id, segment, count(*) AS order_count,
         CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_spend
  FROM sales GROUP BY customer_id, segment
)
"""


def with_staging(body: str) -> str:
    """Prefix ``body`` with the staging and valid-sale CTEs."""
    return "WITH " + STAGING_CTES + body


REVENUE_BY_CATEGORY = with_staging("""
SELECT product_type, CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_revenue
FROM sales GROUP BY product_type ORDER BY total_revenue DESC, product_type
""")

CATEGORY_REVENUE_QUANTITY = with_staging("""
SELECT product_type, CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_revenue,
       CAST(sum(product_quantity) AS BIGINT) AS total_quantity
FROM sales GROUP BY product_type ORDER BY total_revenue DESC, product_type
""")

MONTHLY_CATEGORY_REVENUE = with_staging("""
SELECT calendar_year, calendar_month, product_type,
       CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_revenue,
       make_date(calendar_year, calendar_month, 1) AS period
FROM sales GROUP BY calendar_year, calendar_month, product_type
ORDER BY calendar_year, calendar_month, product_type
""")

REVENUE_BY_SEGMENT = with_staging("""
SELECT segment, CAST(sum(line_revenue) AS DECIMAL(31,2)) AS revenue FROM sales GROUP BY segment
""")

CUSTOMER_BEHAVIOR = with_staging("""
SELECT customer_id, segment, order_count, total_spend FROM behavior
""")

BUYER_TYPES = with_staging("""
SELECT customer_id, segment, order_count, total_spend,
       CASE WHEN order_count = 1 THEN 'One-Time' WHEN order_count <= 5 THEN 'Repeat (2-5)'
            ELSE 'Loyal (6+)' END AS buyer_type
FROM behavior
""")

BUYER_TYPE_DISTRIBUTION = with_staging("""
SELECT buyer_type, count(*) AS count FROM (
  SELECT CASE WHEN order_count = 1 THEN 'One-Time' WHEN order_count <= 5 THEN 'Repeat (2-5)'
              ELSE 'Loyal (6+)' END AS buyer_type FROM behavior) t
GROUP BY buyer_type ORDER BY count DESC, buyer_type
""")

SEGMENT_SUMMARY = with_staging("""
SELECT segment, CAST(sum(total_spend) AS DOUBLE) / count(*) AS avg_spend,
       CAST(sum(order_count) AS DOUBLE) / count(*) AS avg_orders, count(*) AS customers
FROM behavior GROUP BY segment
""")

REVENUE_BY_CHANNEL = with_staging("""
SELECT channel_name, CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_revenue
FROM sales GROUP BY channel_name ORDER BY total_revenue DESC, channel_name
""")

REVENUE_BY_PROMOTION = with_staging("""
SELECT promo_code, CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_revenue
FROM sales GROUP BY promo_code ORDER BY total_revenue DESC, promo_code
""")

CHANNEL_PROMOTION_IMPACT = with_staging("""
SELECT channel_name, promo_code, CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_revenue,
       CAST(sum(product_quantity) AS BIGINT) AS total_quantity
FROM sales GROUP BY channel_name, promo_code
""")

TOP_PRODUCTS = with_staging("""
SELECT product_model, CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_revenue
FROM sales GROUP BY product_model ORDER BY total_revenue DESC, product_model LIMIT 15
""")

MONTHLY_SALES_FOR_YEAR = with_staging("""
SELECT calendar_month, CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_revenue,
       CAST(sum(product_quantity) AS BIGINT) AS total_quantity
FROM sales WHERE calendar_year = 2025 GROUP BY calendar_month ORDER BY calendar_month
""")

PROMOTIONS_BY_ORDERS = with_staging("""
SELECT promo_code, count(*) AS orders FROM sales WHERE promo_code <> 'None'
GROUP BY promo_code ORDER BY orders DESC, promo_code
""")

PRODUCT_REVENUE_VS_QUANTITY = with_staging("""
SELECT product_id, product_model, product_type, total_revenue, total_quantity,
       CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (ORDER BY total_quantity DESC) AS INTEGER) AS quantity_rank
FROM (SELECT product_id, product_model, product_type,
             CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_revenue,
             CAST(sum(product_quantity) AS BIGINT) AS total_quantity
      FROM sales GROUP BY product_id, product_model, product_type) p
""")

BEST_SELLERS_BY_CHANNEL = with_staging("""
SELECT channel_name, product_id, total_quantity, total_revenue,
       CAST(rank() OVER (PARTITION BY channel_name ORDER BY total_quantity DESC) AS INTEGER) AS quantity_rank
FROM (SELECT channel_name, product_id, CAST(sum(product_quantity) AS BIGINT) AS total_quantity,
             CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_revenue
      FROM sales GROUP BY channel_name, product_id) p
""")

CATEGORY_GROWTH = with_staging("""
, monthly AS (
  SELECT product_type, make_date(calendar_year, calendar_month, 1) AS period,
         CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_revenue
  FROM sales GROUP BY ALL)
SELECT m.product_type, m.period, m.total_revenue, p.total_revenue AS previous_revenue,
       CAST(m.total_revenue - p.total_revenue AS DECIMAL(32,2)) AS change,
       CASE WHEN p.total_revenue <> 0
            THEN CAST(m.total_revenue - p.total_revenue AS DOUBLE) / CAST(p.total_revenue AS DOUBLE) END AS growth
FROM monthly m LEFT JOIN monthly p
  ON m.product_type = p.product_type AND p.period = m.period - INTERVAL 1 MONTH
""".replace("\n, monthly", ", monthly", 1))

SPENDING_TIERS = with_staging("""
SELECT tier,
       CAST(CASE tier WHEN 1 THEN 500 WHEN 2 THEN 2000 WHEN 3 THEN 10000 WHEN 4 THEN 50000 END AS DECIMAL(31,2)) AS lower_bound,
       CAST(CASE tier WHEN 0 THEN 500 WHEN 1 THEN 2000 WHEN 2 THEN 10000 WHEN 3 THEN 50000 END AS DECIMAL(31,2)) AS upper_bound,
       count(*) AS customers, CAST(sum(total_spend) AS DECIMAL(31,2)) AS revenue
FROM (SELECT total_spend,
             CASE WHEN total_spend < 500 THEN 0 WHEN total_spend < 2000 THEN 1
                  WHEN total_spend < 10000 THEN 2 WHEN total_spend < 50000 THEN 3 ELSE 4 END AS tier
      FROM behavior) b
GROUP BY tier
""")

PRODUCT_REVENUE_CONCENTRATION = with_staging("""
, per_product AS (
  SELECT product_id, CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_revenue FROM sales GROUP BY product_id)
SELECT product_id, total_revenue,
       row_number() OVER (ORDER BY total_revenue DESC, product_id) AS position,
       CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) AS share,
       CAST(sum(total_revenue) OVER (ORDER BY total_revenue DESC, product_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / CAST(sum(total_revenue) OVER () AS DOUBLE) AS cumulative_share
FROM per_product
""".replace("\n, per_product", ", per_product", 1))

CUSTOMER_REVENUE_CONCENTRATION = with_staging("""
SELECT customer_id, total_spend,
       row_number() OVER (ORDER BY total_spend DESC, customer_id) AS position,
       CAST(total_spend AS DOUBLE) / CAST(sum(total_spend) OVER () AS DOUBLE) AS share,
       CAST(sum(total_spend) OVER (ORDER BY total_spend DESC, customer_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / CAST(sum(total_spend) OVER () AS DOUBLE) AS cumulative_share
FROM behavior
""")

PROMOTION_LIFT = with_staging("""
, per_code AS (
  SELECT promo_code, count(*) AS sales,
         CAST(sum(product_quantity) AS DOUBLE) / count(*) AS avg_units,
         CAST(sum(line_revenue) AS DOUBLE) / count(*) AS avg_revenue
  FROM sales GROUP BY promo_code),
base AS (SELECT avg_units AS bu, avg_revenue AS br FROM per_code WHERE promo_code = 'None')
SELECT promo_code, sales, avg_units, avg_revenue,
       avg_units / (SELECT bu FROM base) AS units_lift,
       avg_revenue / (SELECT br FROM base) AS revenue_lift
FROM per_code
""".replace("\n, per_code", ", per_code", 1))

WEEKDAY_WEEKEND_REVENUE = with_staging("""
SELECT weekday_indicator, CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_revenue,
       CAST(sum(product_quantity) AS BIGINT) AS total_quantity, count(*) AS sales,
       count(DISTINCT date) AS days
FROM sales GROUP BY weekday_indicator
""")

DAILY_CHANNEL_REVENUE = with_staging("""
SELECT date, channel_name, CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_revenue, count(*) AS sales
FROM sales GROUP BY date, channel_name
""")

SALES_ENRICHED = with_staging("""
SELECT product_id, product_model, product_type, customer_id, segment, date, calendar_year,
       calendar_month, weekday_indicator, channel_name, promo_code, discount_percent,
       product_quantity, product_price, line_revenue
FROM sales
""")

DIM_CUSTOMER = with_staging("""
SELECT customer_id, first_name, last_name, email, segment FROM staged_customers
""")

DIM_PRODUCT = with_staging("""
SELECT product_id, product_model, product_type FROM dim_product
""")

DIM_DATE = with_staging("""
SELECT DISTINCT CAST(year(time_stamp) * 10000 + month(time_stamp) * 100 + day(time_stamp) AS INTEGER) AS date_id,
       CAST(time_stamp AS DATE) AS date, rpad(dayname(time_stamp), 9, ' ') AS day_of_week,
       CAST(month(time_stamp) AS INTEGER) AS calendar_month, CAST(year(time_stamp) AS INTEGER) AS calendar_year,
       CASE WHEN dayofweek(time_stamp) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS weekday_indicator
FROM valid_sales
""")

CUSTOMER_COHORTS = with_staging("""
, buying AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', date) AS DATE) AS month FROM sales),
starts AS (SELECT customer_id, min(month) AS cohort_month FROM buying GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM starts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, date_trunc('month', date)) AS INTEGER) AS months_since,
       any_value(cohort_size) AS cohort_size, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention,
       CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_revenue
FROM sales JOIN starts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2
""")

PROMOTION_COST = with_staging(rf"""
, numbered AS (SELECT row_number() OVER () AS n, * FROM valid_sales),
latest AS (
  SELECT n, arg_max_null(u.product_price, (u.updated_at, u._id)) AS price_text, count(u._id) AS updates
  FROM numbered s LEFT JOIN catalog_updates u ON u.product_id = s.product_id AND u.updated_at <= s.time_stamp
  GROUP BY n),
priced AS (
  SELECT s.promo_code, s.quantity, s.price, CASE WHEN l.updates = 0 THEN c.product_price ELSE
    TRY_CAST(regexp_replace(l.price_text, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS DECIMAL(10,2)) END AS list_price
  FROM numbered s JOIN latest l USING (n) JOIN staged_catalog c ON c.product_id = s.product_id),
totals AS (
  SELECT promo_code, count(*) AS sales, count(*) FILTER (list_price IS NULL) AS unpriced_sales,
         coalesce(sum(list_price * quantity), 0) AS list_value,
         coalesce(sum(price * quantity) FILTER (list_price IS NOT NULL), 0) AS total_revenue
  FROM priced GROUP BY promo_code)
SELECT *, list_value - total_revenue AS discount_given,
       CAST(list_value - total_revenue AS DOUBLE) / nullif(CAST(list_value AS DOUBLE), 0) AS discount_share
FROM totals
""")

REPORT_SQL = {
    "customer_cohorts": CUSTOMER_COHORTS,
    "promotion_cost": PROMOTION_COST,
    "revenue_by_category": REVENUE_BY_CATEGORY,
    "category_revenue_quantity": CATEGORY_REVENUE_QUANTITY,
    "monthly_category_revenue": MONTHLY_CATEGORY_REVENUE,
    "revenue_by_segment": REVENUE_BY_SEGMENT,
    "customer_behavior": CUSTOMER_BEHAVIOR,
    "buyer_types": BUYER_TYPES,
    "buyer_type_distribution": BUYER_TYPE_DISTRIBUTION,
    "segment_summary": SEGMENT_SUMMARY,
    "revenue_by_channel": REVENUE_BY_CHANNEL,
    "revenue_by_promotion": REVENUE_BY_PROMOTION,
    "channel_promotion_impact": CHANNEL_PROMOTION_IMPACT,
    "top_products": TOP_PRODUCTS,
    "monthly_sales_for_year": MONTHLY_SALES_FOR_YEAR,
    "promotions_by_orders": PROMOTIONS_BY_ORDERS,
    "product_revenue_vs_quantity": PRODUCT_REVENUE_VS_QUANTITY,
    "best_sellers_by_channel": BEST_SELLERS_BY_CHANNEL,
    "category_growth": CATEGORY_GROWTH,
    "spending_tiers": SPENDING_TIERS,
    "product_revenue_concentration": PRODUCT_REVENUE_CONCENTRATION,
    "customer_revenue_concentration": CUSTOMER_REVENUE_CONCENTRATION,
    "promotion_lift": PROMOTION_LIFT,
    "weekday_weekend_revenue": WEEKDAY_WEEKEND_REVENUE,
    "daily_channel_revenue": DAILY_CHANNEL_REVENUE,
    "sales_enriched": SALES_ENRICHED,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
}
