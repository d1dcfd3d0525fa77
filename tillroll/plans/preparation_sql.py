"""DuckDB SQL for the encoding and scaling queries."""

from tillroll.plans.lines_sql import VALID_SALES
from tillroll.plans.quality_sql import SUMMARY_AGGREGATES

_INDICATORS = ", ".join(
    f"(country_code = {code})::INT AS country_{code}" for code in range(10)
)

ENCODED_COUNTRIES = f"""
WITH valid AS ({VALID_SALES}),
frequent AS (
    SELECT country FROM valid WHERE country IS NOT NULL
    GROUP BY country ORDER BY count(*) DESC, country LIMIT 10
),
codes AS (
    SELECT country, (row_number() OVER (ORDER BY country) - 1)::INT AS country_code FROM frequent
)
SELECT row_id, country, country_code, {_INDICATORS} FROM valid JOIN codes USING (country)
"""

_SCALED_VALUES = f"""
SELECT row_id, measure, x AS raw,
       if(min(x) OVER same = max(x) OVER same, 0,
          (x - avg(x) OVER same) / stddev_pop(x) OVER same) AS standard,
       if(min(x) OVER same = max(x) OVER same, 0,
          (x - min(x) OVER same) / (max(x) OVER same - min(x) OVER same)) AS minmax
FROM (
    SELECT row_id, unnest(['quantity', 'price', 'revenue']) AS measure,
           unnest([quantity, price, revenue]) AS x
    FROM ({VALID_SALES})
)
WINDOW same AS (PARTITION BY measure)
"""

SCALED_MEASURES = f"""
SELECT row_id,
       max(standard) FILTER (measure = 'quantity') AS z_quantity,
       max(standard) FILTER (measure = 'price') AS z_price,
       max(standard) FILTER (measure = 'revenue') AS z_revenue,
       max(minmax) FILTER (measure = 'quantity') AS minmax_quantity,
       max(minmax) FILTER (measure = 'price') AS minmax_price,
       max(minmax) FILTER (measure = 'revenue') AS minmax_revenue
FROM ({_SCALED_VALUES})
GROUP BY row_id
"""

_VALUES_PER_SCALING = f"""
SELECT measure, unnest(['raw', 'standard', 'minmax']) AS scaling,
       unnest([raw, standard, minmax]) AS x
FROM (
    ({_SCALED_VALUES})
    UNION ALL SELECT NULL, unnest(['quantity', 'price', 'revenue']), NULL, NULL, NULL
)
"""

SCALING_SUMMARY = f"""
SELECT measure, scaling, count(x) AS value_count, {SUMMARY_AGGREGATES}
FROM ({_VALUES_PER_SCALING})
GROUP BY measure, scaling
"""
