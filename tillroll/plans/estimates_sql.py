"""DuckDB reference SQL for the exact counts that ``approx_country_reach`` estimates."""

EXACT_COUNTRY_REACH = """
SELECT if(grouping(country) = 1, 'all', 'country') AS scope, country, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_estimate,
       count(DISTINCT invoice) AS invoice_estimate,
       count(DISTINCT stock_code) AS product_estimate
FROM invoice_lines
GROUP BY ROLLUP (country)
"""
