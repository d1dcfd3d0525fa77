"""DuckDB reference SQL for the line-level queries, plus subqueries shared with other modules."""

ALL_LINES = """
SELECT *, quantity * price AS revenue
FROM (
    SELECT * REPLACE (if(isnan(price), NULL, price) AS price,
                      if(isnan(discount), NULL, discount) AS discount,
                      if(isnan(shipping_cost), NULL, shipping_cost) AS shipping_cost)
    FROM invoice_lines
)
"""

VALID_SALES = f"""
SELECT * FROM ({ALL_LINES}) WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0
"""

ENRICHED_LINES = f"""
SELECT * REPLACE (if(regexp_matches(description, '[^ ]'), description, 'Unknown') AS description),
       revenue * (1 - discount) + shipping_cost AS net_revenue,
       year(invoice_date)::INT AS sale_year,
       month(invoice_date)::INT AS sale_month,
       (dayofweek(invoice_date) + 1)::INT AS week_day,
       CASE WHEN country IN ('EIRE', 'United Kingdom') THEN 'UK and Ireland'
            WHEN country IN ('Canada', 'USA') THEN 'North America'
            WHEN country IN ('Austria', 'Belgium', 'Czech Republic', 'Denmark', 'Finland',
                             'France', 'Germany', 'Greece', 'Italy', 'Netherlands', 'Norway',
                             'Poland', 'Portugal', 'Spain', 'Sweden', 'Switzerland') THEN 'Europe'
            ELSE 'Other' END AS region,
       (customer_id IS NULL)::INT AS customer_missing,
       if(quantity >= 0, 'Sale', 'Return') AS transaction_type,
       coalesce(revenue >= 150, false) AS high_value,
       if(quantity > 0, 1, 0) + if(price > 0, 1, 0) + if(revenue > 0, 1, 0) AS potential_score
FROM ({ALL_LINES})
"""

SALE_LINES = f"SELECT * FROM ({ENRICHED_LINES}) WHERE quantity >= 0"

DERIVED_COLUMNS = f"""
SELECT row_id, description, revenue, net_revenue, sale_year, sale_month, week_day, region,
       customer_missing, transaction_type, high_value, potential_score
FROM ({ENRICHED_LINES})
"""

LINE_BANDS = f"""
SELECT row_id,
       CASE WHEN revenue >= 150 THEN 'large' WHEN revenue >= 50 THEN 'medium'
            WHEN revenue >= 0 THEN 'small' WHEN revenue < 0 THEN 'negative' END AS revenue_band,
       CASE WHEN quantity >= 21 THEN 'high' WHEN quantity >= 6 THEN 'normal'
            WHEN quantity >= 0 THEN 'low' WHEN quantity < 0 THEN 'return' END AS quantity_band
FROM ({ALL_LINES})
"""

VALID_SALES_LINES = f"""
SELECT row_id, invoice, stock_code, customer_id, country,
       strftime(invoice_date, '%Y-%m') AS year_month, revenue
FROM ({VALID_SALES})
"""

ROUTED_LINES = f"""
SELECT if(quantity >= 0, 'sales', 'returns') AS subset, * FROM ({ENRICHED_LINES})
UNION ALL
SELECT 'customers_known', * FROM ({ENRICHED_LINES}) WHERE customer_id IS NOT NULL
"""

LINE_SUBSETS = (
    f"SELECT subset, row_id, customer_id, quantity, revenue FROM ({ROUTED_LINES})"
)

SALES_WITH_COUNTRY_TOTALS = f"""
WITH sales AS ({SALE_LINES}),
totals AS (
    SELECT country, sum(revenue) AS country_revenue, count(DISTINCT customer_id) AS clients
    FROM sales WHERE customer_id IS NOT NULL GROUP BY country
)
SELECT row_id, sales.country, revenue, country_revenue,
       country_revenue / clients AS revenue_per_client
FROM sales LEFT JOIN totals ON sales.country IS NOT DISTINCT FROM totals.country
"""
