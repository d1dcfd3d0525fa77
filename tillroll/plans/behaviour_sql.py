"""DuckDB reference SQL for the cross-sell and cohort queries."""

from tillroll.plans.lines_sql import VALID_SALES

CROSS_SELL_SUGGESTIONS = f"""
WITH items AS (
    SELECT DISTINCT invoice, stock_code FROM ({VALID_SALES})
    WHERE invoice IS NOT NULL AND stock_code IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM items),
pairs AS (
    SELECT a.stock_code, b.stock_code AS partner_code, count(*) AS pair_count,
           a.baskets AS product_count, b.baskets AS partner_count
    FROM counted a JOIN counted b ON a.invoice = b.invoice AND a.stock_code != b.stock_code
    GROUP BY ALL
)
SELECT stock_code, partner_code,
       (row_number() OVER (PARTITION BY stock_code ORDER BY pair_count DESC, partner_code))::INT
           AS place,
       pair_count, product_count, partner_count, pair_count / product_count AS confidence,
       confidence * (SELECT count(DISTINCT invoice) FROM items) / partner_count AS lift
FROM pairs
QUALIFY place <= 10
"""

COHORT_ACTIVITY = f"""
WITH dated AS (
    SELECT customer_id, revenue, invoice_date,
           date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id)) AS cohort,
           max(invoice_date) OVER () AS last_date
    FROM ({VALID_SALES}) WHERE invoice_date IS NOT NULL
),
calendar AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size,
           unnest(range(date_diff('month', cohort, max(last_date)) + 1))::INT AS months_since
    FROM dated GROUP BY cohort
)
SELECT strftime(calendar.cohort, '%Y-%m') AS cohort_month, months_since, cohort_size,
       count(DISTINCT customer_id) AS active_count,
       100 * active_count / cohort_size AS retention_percent,
       coalesce(sum(revenue), 0) AS total_revenue
FROM calendar LEFT JOIN dated
    ON dated.cohort = calendar.cohort
    AND date_diff('month', dated.cohort, invoice_date) = months_since
GROUP BY calendar.cohort, months_since, cohort_size
"""
