"""DuckDB SQL for the invoice-level aggregations."""

from tillroll.plans.lines_sql import VALID_SALES

INVOICE_TOTALS = f"""
SELECT invoice, count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity,
       avg(price) AS avg_price, sum(revenue) AS total_revenue,
       count(DISTINCT stock_code) AS unique_products,
       any_value(customer_id ORDER BY row_id) AS customer_id,
       any_value(country ORDER BY row_id) AS country,
       any_value(invoice_date ORDER BY row_id) AS invoice_date
FROM ({VALID_SALES})
WHERE invoice IS NOT NULL
GROUP BY invoice
"""

INVOICE_FEATURES = f"""
SELECT * EXCLUDE (line_count), (isodow(invoice_date) - 1)::INT AS day_of_week,
       hour(invoice_date)::INT AS hour_of_day, month(invoice_date)::INT AS month_of_year,
       (dense_rank() OVER (ORDER BY country NULLS LAST) - 1)::INT AS country_code,
       ln(1 + total_revenue) AS log_revenue
FROM ({INVOICE_TOTALS})
"""
