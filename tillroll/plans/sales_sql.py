"""DuckDB SQL for the reports on valid sales."""

from tillroll.plans.lines_sql import VALID_SALES

_RANKED_COUNTRIES = f"""
SELECT country, (row_number() OVER (ORDER BY round(sum(revenue), 2) DESC, country))::INT AS place,
       sum(revenue) AS total_revenue, avg(revenue) AS avg_revenue, count(*) AS line_count,
       sum(quantity)::BIGINT AS total_quantity, avg(quantity) AS avg_quantity,
       count(DISTINCT customer_id) AS customer_count
FROM ({VALID_SALES})
WHERE country IS NOT NULL
GROUP BY country
"""

REVENUE_BY_COUNTRY = f"""
SELECT country, place, total_revenue, avg_revenue, line_count FROM ({_RANKED_COUNTRIES})
"""

TOP_COUNTRY_METRICS = f"SELECT * FROM ({_RANKED_COUNTRIES}) WHERE place <= 10"

TOP_COUNTRIES_BY_MEAN_REVENUE = f"""
SELECT country, (row_number() OVER (ORDER BY round(avg_revenue, 6) DESC, country))::INT AS place,
       avg_revenue
FROM (SELECT country, avg_revenue FROM ({_RANKED_COUNTRIES}))
QUALIFY place <= 10
"""

TOP_COUNTRY_SHARES = f"""
SELECT country, place, total_revenue,
       100 * total_revenue / sum(total_revenue) OVER () AS share_percent
FROM ({_RANKED_COUNTRIES})
WHERE place <= 5
"""

MONTHLY_REVENUE = f"""
SELECT strftime(invoice_date, '%Y-%m') AS year_month, sum(revenue) AS total_revenue
FROM ({VALID_SALES})
GROUP BY year_month
"""

SALES_REPORT = f"""
WITH valid AS ({VALID_SALES}), countries AS ({_RANKED_COUNTRIES})
SELECT * FROM (
    SELECT 'kpi' AS section, unnest(['total_revenue', 'avg_price', 'max_quantity']) AS item,
           NULL::INT AS place, unnest([sum(revenue), avg(price), max(quantity)]) AS amount
    FROM valid
    UNION ALL
    SELECT 'month_revenue', year_month, NULL, total_revenue FROM ({MONTHLY_REVENUE})
    UNION ALL
    SELECT 'country_revenue', country, place, total_revenue FROM countries
    UNION ALL
    SELECT 'country_lines', country,
           (row_number() OVER (ORDER BY line_count DESC, country))::INT, line_count
    FROM countries
    UNION ALL
    SELECT 'product_revenue', description,
           (row_number() OVER (ORDER BY round(sum(revenue), 2) DESC, description))::INT,
           sum(revenue)
    FROM valid WHERE description IS NOT NULL GROUP BY description
)
WHERE place IS NULL OR place <= 10
"""
