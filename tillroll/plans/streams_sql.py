"""DuckDB queries for the expected results of the streaming jobs after all input is processed."""

from tillroll.plans.lines_sql import ROUTED_LINES, VALID_SALES_LINES

SUBSET_TOTALS = f"""
SELECT subset, region, count(*) AS line_count, count(*) FILTER (high_value) AS high_value_count,
       sum(revenue) AS total_revenue
FROM ({ROUTED_LINES})
GROUP BY subset, region
"""

MONTHLY_REVENUE_BY_COUNTRY = f"""
SELECT year_month, country, count(*) AS line_count, sum(revenue) AS total_revenue
FROM ({VALID_SALES_LINES})
GROUP BY year_month, country
"""
