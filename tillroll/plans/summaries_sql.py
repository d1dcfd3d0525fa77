"""DuckDB queries for the sale line summaries."""

from tillroll.plans.lines_sql import ENRICHED_LINES, SALE_LINES

COUNTRY_SUMMARY = f"""
SELECT country, region, count(*) AS line_count, count(DISTINCT invoice) AS order_count,
       count(DISTINCT customer_id) AS client_count, sum(revenue) AS total_revenue,
       avg(revenue) AS avg_revenue, total_revenue / client_count AS revenue_per_client
FROM ({SALE_LINES})
WHERE customer_id IS NOT NULL
GROUP BY country, region
"""

REGION_REPORT = f"""
SELECT region, sum(order_count)::BIGINT AS order_count, sum(client_count)::BIGINT AS client_count,
       sum(total_revenue) AS total_revenue, avg(revenue_per_client) AS avg_revenue_per_client
FROM ({COUNTRY_SUMMARY})
GROUP BY region
"""

_RANKED_MARKETS = f"""
SELECT (row_number() OVER ranking)::INT AS place,
       country, region, order_count, client_count, total_revenue, revenue_per_client
FROM ({COUNTRY_SUMMARY})
WINDOW ranking AS (ORDER BY round(total_revenue, 2) DESC NULLS LAST, country NULLS FIRST)
"""

TOP_MARKET_LISTING = f"""
SELECT *, format('{{:,.2f}}', total_revenue) AS revenue_text
FROM ({_RANKED_MARKETS})
WHERE place <= 10
"""

TOP_MARKETS_BY_REGION = f"""
SELECT region, count(*) AS country_count, sum(total_revenue) AS total_revenue
FROM ({_RANKED_MARKETS})
WHERE place <= 12
GROUP BY region
"""

PRODUCT_SUMMARY = f"""
SELECT category, description, sum(quantity)::BIGINT AS total_quantity,
       sum(revenue) AS total_revenue, avg(price) AS avg_price
FROM ({SALE_LINES})
GROUP BY category, description
"""

TOP_PRODUCTS = f"""
SELECT (row_number() OVER ranking)::INT AS place, *
FROM ({PRODUCT_SUMMARY})
WINDOW ranking AS (
    ORDER BY round(total_revenue, 2) DESC NULLS LAST, category NULLS FIRST, description
)
QUALIFY place <= 25
"""

PRODUCT_RETURN_RATES = f"""
SELECT category, description,
       count(*) FILTER (sold) AS sale_count, count(*) FILTER (NOT sold) AS return_count,
       coalesce(sum(quantity) FILTER (sold), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantity) FILTER (NOT sold), 0)::BIGINT AS units_returned,
       coalesce(-sum(revenue) FILTER (NOT sold), 0) AS returned_value,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM (SELECT *, transaction_type = 'Sale' AS sold FROM ({ENRICHED_LINES}))
GROUP BY category, description
"""

NET_REVENUE_BY_REGION_MONTH = f"""
SELECT region, sale_year, sale_month, transaction_type, count(*) AS line_count,
       count(*) FILTER (high_value) AS high_value_count,
       sum(revenue) AS gross_revenue, sum(net_revenue) AS net_revenue
FROM ({ENRICHED_LINES})
GROUP BY region, sale_year, sale_month, transaction_type
"""
