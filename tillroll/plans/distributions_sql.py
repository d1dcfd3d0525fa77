"""DuckDB reference SQL for the distribution and correlation queries."""

from tillroll.plans.lines_sql import SALE_LINES, VALID_SALES

SALES_SUMMARY_STATS = f"""
WITH measured AS (
    SELECT unnest(['quantity', 'price', 'revenue', 'discount', 'shipping_cost']) AS measure,
           unnest([quantity, price, revenue, discount, shipping_cost]) AS x
    FROM (({SALE_LINES}) UNION ALL BY NAME SELECT NULL AS row_id)
),
ranked AS (
    SELECT *, count(x) OVER (PARTITION BY measure) AS n,
           row_number() OVER (PARTITION BY measure ORDER BY x NULLS LAST) AS r
    FROM measured
)
SELECT measure, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
       min(x) AS min_value,
       avg(x) FILTER (r BETWEEN n * 0.25 AND n * 0.25 + 1) AS q1,
       avg(x) FILTER (r BETWEEN n * 0.5 AND n * 0.5 + 1) AS median_value,
       avg(x) FILTER (r BETWEEN n * 0.75 AND n * 0.75 + 1) AS q3,
       max(x) AS max_value
FROM ranked
GROUP BY measure
"""

CORRELATION_MATRIX = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS measure_a, '{b}' AS measure_b,
           if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM ({VALID_SALES})
    """
    for a in ("quantity", "price", "revenue")
    for b in ("quantity", "price", "revenue")
)

LINE_HISTOGRAMS = f"""
WITH measured AS (
    SELECT unnest(['quantity', 'price', 'revenue', 'price']) AS measure,
           unnest([30, 30, 30, 50]) AS bin_count, unnest([quantity, price, revenue, price]) AS x
    FROM ({VALID_SALES})
),
layout AS (
    SELECT measure, bin_count, if(min(x) = max(x), min(x) - 0.5, min(x)) AS low,
           if(min(x) = max(x), 1, max(x) - min(x)) / bin_count AS width
    FROM measured GROUP BY measure, bin_count
),
binned AS (
    SELECT measure, bin_count, x, least(floor((x - low) / width + 1e-9), bin_count - 1) AS bin_no
    FROM measured JOIN layout USING (measure, bin_count)
)
SELECT measure, bin_count, bin_no::INT AS bin_no, low + bin_no * width AS lower_edge,
       low + (bin_no + 1) * width AS upper_edge, count(x) AS line_count
FROM (SELECT *, unnest(range(bin_count)) AS bin_no FROM layout)
LEFT JOIN binned USING (measure, bin_count, bin_no)
GROUP BY ALL
"""

# CTEs to append to a WITH clause that defines measured(value_scale, x).
_AUTOMATIC_BINS = """
spread AS (
    SELECT value_scale, count(*) AS n, min(x) AS least_x, max(x) - min(x) AS span,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr, stddev_samp(x) AS deviation
    FROM measured GROUP BY value_scale
),
layout AS (
    SELECT *, if(iqr = 0, 0, span * cbrt(n) / (2 * iqr)) AS by_spread,
           if(span = 0, 1, ceil(greatest(log2(n) + 1, by_spread)))::BIGINT AS bin_count,
           if(span = 0, least_x - 0.5, least_x) AS low, if(span = 0, 1, span / bin_count) AS width
    FROM spread
),
bins AS (
    SELECT value_scale, least(floor((x - low) / width + 1e-9), bin_count - 1)::BIGINT AS bin_no,
           bin_count, low + bin_no * width AS lower_edge, low + (bin_no + 1) * width AS upper_edge
    FROM measured JOIN layout USING (value_scale)
)
"""

LINE_REVENUE_HISTOGRAM = f"""
WITH measured AS (
    SELECT 'raw' AS value_scale, revenue AS x FROM ({SALE_LINES}) WHERE revenue IS NOT NULL
),
{_AUTOMATIC_BINS}
SELECT bin_no, bin_count, lower_edge, upper_edge, count(*) AS line_count,
       100 * count(*) / (SELECT count(*) FROM measured) AS line_percent
FROM bins
GROUP BY bin_no, bin_count, lower_edge, upper_edge
"""

_ORDER_VALUES = f"""
WITH measured AS (
    SELECT unnest(['raw', 'log']) AS value_scale, unnest([sum(revenue), ln(1 + sum(revenue))]) AS x
    FROM ({VALID_SALES}) WHERE invoice IS NOT NULL GROUP BY invoice
),
{_AUTOMATIC_BINS}
"""

INVOICE_VALUE_HISTOGRAM = f"""
{_ORDER_VALUES}
SELECT *, count(*) AS invoice_count FROM bins GROUP BY ALL
"""

INVOICE_VALUE_DENSITY = f"""
{_ORDER_VALUES},
points AS (
    SELECT *, least_x + point_no * span / 199 AS point_value, deviation * pow(n, -0.2) AS h
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM layout WHERE span > 0)
),
estimates AS (
    SELECT value_scale, point_no, point_value, n, width,
           avg(exp(-pow((point_value - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS estimate
    FROM points JOIN measured USING (value_scale)
    GROUP BY ALL
)
SELECT value_scale, point_no, point_value, if(estimate < 1e-12, 0, estimate) AS density,
       density * n * width AS scaled_count
FROM estimates
"""

LINE_REVENUE_NORMAL_CURVE = f"""
SELECT point_no, mean_value + std_dev * (8 * point_no / 199 - 4) AS point_value,
       exp(-pow(8 * point_no / 199 - 4, 2) / 2) / (std_dev * sqrt(2 * pi())) AS density,
       mean_value, std_dev
FROM (
    SELECT unnest(range(200))::INT AS point_no,
           avg(revenue) AS mean_value, stddev_samp(revenue) AS std_dev
    FROM ({SALE_LINES})
    HAVING min(revenue) < max(revenue)
)
"""
