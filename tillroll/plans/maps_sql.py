"""DuckDB SQL for the map queries."""

from tillroll.plans.lines_sql import VALID_SALES

_MAPPED_SALES = f"""
SELECT *, CASE country WHEN 'Channel Islands' THEN 'United Kingdom'
                       WHEN 'Czech Republic' THEN 'Czechia'
                       WHEN 'EIRE' THEN 'Ireland'
                       WHEN 'European Community' THEN 'France'
                       WHEN 'RSA' THEN 'South Africa'
                       WHEN 'USA' THEN 'United States of America'
                       ELSE country END AS shape_name
FROM ({VALID_SALES})
"""

_SHAPE_TOTALS = f"""
SELECT shape_id, shape_name, sum(revenue) AS total_revenue,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(min_lon <= 45 AND max_lon >= -25 AND min_lat <= 72 AND max_lat >= 34
                AND NOT isnan(max_lon + max_lat), false) AS in_europe
FROM country_shapes LEFT JOIN ({_MAPPED_SALES}) USING (shape_name)
GROUP BY ALL
"""

_SHADE = """
(total_revenue - min(total_revenue) OVER ())
/ coalesce(nullif(max(total_revenue) OVER () - min(total_revenue) OVER (), 0), 1) AS shade
"""

SALES_MAP = f"""
SELECT shape_id, shape_name, total_revenue, {_SHADE}, total_revenue IS NULL AS no_data, in_europe
FROM ({_SHAPE_TOTALS})
"""

MARKETS_PER_SHAPE = f"""
SELECT *, {_SHADE}
FROM (
    SELECT shape_id, shape_name, country, sum(revenue) AS total_revenue
    FROM country_shapes LEFT JOIN ({_MAPPED_SALES}) USING (shape_name)
    GROUP BY ALL
)
"""

EUROPE_EXPANSION_MARKETS = f"""
SELECT shape_id, shape_name,
       (row_number() OVER (ORDER BY round(coalesce(total_revenue, 0), 2), shape_id))::INT AS place,
       coalesce(total_revenue, 0) AS total_revenue, customer_count
FROM ({_SHAPE_TOTALS})
WHERE in_europe
"""

UNMAPPED_MARKETS = f"""
SELECT country, count(*) AS line_count, sum(revenue) AS total_revenue
FROM ({_MAPPED_SALES}) ANTI JOIN country_shapes USING (shape_name)
GROUP BY country
"""
