"""DuckDB SQL for the profiling and cleaning queries."""

from tillroll.plans.lines_sql import ALL_LINES, VALID_SALES

# Summary statistics for a column named x.
SUMMARY_AGGREGATES = """
avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
quantile_cont(x, 0.75) AS q3, max(x) AS max_value
"""

# Maps each profiled column to its data type and a SQL expression for its numeric value.
_COLUMNS = {
    "invoice": ("string", "NULL"),
    "stock_code": ("string", "NULL"),
    "description": ("string", "NULL"),
    "category": ("string", "NULL"),
    "quantity": ("bigint", "quantity"),
    "invoice_date": ("timestamp_ntz", "epoch_us(invoice_date) / 1e6"),
    "price": ("double", "price"),
    "customer_id": ("bigint", "customer_id"),
    "country": ("string", "NULL"),
    "discount": ("double", "discount"),
    "shipping_cost": ("double", "shipping_cost"),
    "revenue": ("double", "revenue"),
}

DATASET_OVERVIEW = """
SELECT count(*) AS line_count, 12 AS column_count, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT stock_code) AS product_count, count(DISTINCT country) AS country_count
FROM invoice_lines
"""

_COLUMN_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type,
           '{data_type}' IN ('bigint', 'double') AS is_numeric,
           count({name}) AS non_null_count, {SUMMARY_AGGREGATES}
    FROM (SELECT {name}, ({numeric_expr})::DOUBLE AS x FROM ({ALL_LINES}))
    """ for name, (data_type, numeric_expr) in _COLUMNS.items())

COLUMN_PROFILE = f"""
SELECT * REPLACE (if(is_numeric, std_dev, NULL) AS std_dev) FROM ({_COLUMN_STATISTICS})
"""

_MISSING_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           (SELECT count(*) - count({name}) FROM lines) AS missing_before,
           (SELECT count(*) - count({name}) FROM treated) AS missing_after
    """ for name in _COLUMNS)

MISSING_VALUES = f"""
WITH lines AS ({ALL_LINES}),
treated AS (
    SELECT * REPLACE (coalesce(description, 'Unknown') AS description)
    FROM lines WHERE customer_id IS NOT NULL
)
SELECT column_name, (row_number() OVER (ORDER BY missing_before DESC, column_name))::INT AS place,
       missing_before,
       100 * missing_before / (SELECT nullif(count(*), 0) FROM lines) AS percent_before,
       missing_after,
       100 * missing_after / (SELECT nullif(count(*), 0) FROM treated) AS percent_after
FROM ({_MISSING_COUNTS})
"""

CLEANING_AUDIT = f"""
SELECT *, rows_before - rows_after AS rows_removed
FROM (
    SELECT 1 AS step_no, 'known_customer' AS rule_name,
           count(*) AS rows_before, count(customer_id) AS rows_after
    FROM invoice_lines
    UNION ALL
    SELECT 2, 'positive_quantity_and_price',
           count(customer_id), (SELECT count(*) FROM ({VALID_SALES}))
    FROM invoice_lines
)
"""

_WITHIN_FENCES = "BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9"

_OUTLIER_FILTER_CTES = f"""
WITH valid AS ({VALID_SALES}),
quantity_pass AS (
    SELECT quantile_cont(quantity::DOUBLE, 0.25) AS q1, quantile_cont(quantity::DOUBLE, 0.75) AS q3,
           count(*) AS rows_before
    FROM valid
),
usual_quantities AS (SELECT valid.* FROM valid JOIN quantity_pass ON quantity {_WITHIN_FENCES}),
price_pass AS (
    SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3,
           count(*) AS rows_before
    FROM usual_quantities
),
clean AS (SELECT usual_quantities.* FROM usual_quantities JOIN price_pass ON price {_WITHIN_FENCES})
"""

CLEAN_LINES = f"""
{_OUTLIER_FILTER_CTES}
SELECT row_id, invoice, stock_code, coalesce(description, 'Unknown') AS description,
       customer_id, quantity, price, revenue
FROM clean
"""

OUTLIER_FENCES = f"""
{_OUTLIER_FILTER_CTES}
SELECT measure, q1, q3, q3 - q1 AS iqr,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       rows_before, rows_before - rows_after AS rows_removed
FROM (
    SELECT 'quantity' AS measure, *, (SELECT count(*) FROM usual_quantities) AS rows_after
    FROM quantity_pass
    UNION ALL
    SELECT 'price', *, (SELECT count(*) FROM clean) FROM price_pass
)
"""

BOX_PLOT_STATS = f"""
{_OUTLIER_FILTER_CTES},
staged AS (
    SELECT 'before' AS stage, quantity, price, revenue
    FROM ({ALL_LINES}) WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'after', quantity, price, revenue FROM clean
    UNION ALL SELECT unnest(['before', 'after']), NULL, NULL, NULL
),
measured AS (
    SELECT stage, unnest(['quantity', 'price', 'revenue']) AS measure,
           unnest([quantity, price, revenue]) AS x
    FROM staged
),
boxes AS (SELECT stage, measure, {SUMMARY_AGGREGATES} FROM measured GROUP BY stage, measure)
SELECT stage, measure, count(x) AS value_count, q1, median_value, q3,
       min(x) FILTER (x {_WITHIN_FENCES}) AS whisker_low,
       max(x) FILTER (x {_WITHIN_FENCES}) AS whisker_high,
       count(x) FILTER (x NOT {_WITHIN_FENCES}) AS outlier_count
FROM measured JOIN boxes USING (stage, measure)
GROUP BY stage, measure, q1, median_value, q3
"""

OUTLIER_EFFECT_BY_COUNTRY = f"""
{_OUTLIER_FILTER_CTES}
SELECT country, count(*) AS line_count, sum(revenue) AS total_revenue,
       count(*) FILTER (kept) AS kept_count,
       coalesce(sum(revenue) FILTER (kept), 0) AS kept_revenue,
       100 * coalesce(sum(revenue) FILTER (NOT kept), 0) / sum(revenue) AS removed_percent
FROM (SELECT *, row_id IN (SELECT row_id FROM clean) AS kept FROM valid)
WHERE country IS NOT NULL
GROUP BY country
"""
