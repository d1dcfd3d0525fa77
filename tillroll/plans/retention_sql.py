"""DuckDB SQL for the retention features and baseline evaluations."""

from tillroll.plans.lines_sql import VALID_SALES

_MIDPOINT_SPLIT_CTES = f"""
WITH halves AS (
    SELECT *, make_timestamp(
               (epoch_us(min(invoice_date) OVER ()) + epoch_us(max(invoice_date) OVER ())) >> 1
           ) AS midpoint
    FROM ({VALID_SALES})
),
early AS (SELECT * FROM halves WHERE invoice_date <= midpoint),
late AS (SELECT * FROM halves WHERE invoice_date > midpoint)
"""

RETENTION_FEATURES = f"""
{_MIDPOINT_SPLIT_CTES},
homes AS (
    SELECT customer_id, country AS home FROM early WHERE country IS NOT NULL
    GROUP BY customer_id, country
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1
),
customers AS (
    SELECT customer_id, date_sub('day', max(invoice_date), max(midpoint)) AS recency,
           count(DISTINCT invoice) AS frequency,
           sum(revenue) AS total_revenue, avg(revenue) AS avg_revenue,
           sum(quantity)::BIGINT AS total_quantity, avg(quantity) AS avg_quantity,
           coalesce(max(home), 'Unknown') AS country
    FROM early LEFT JOIN homes USING (customer_id)
    GROUP BY customer_id
)
SELECT *, (dense_rank() OVER (ORDER BY country) - 1)::INT AS country_code,
       (customer_id IN (SELECT customer_id FROM late))::INT AS returned
FROM customers
"""

RFM_PER_HALF = f"""
{_MIDPOINT_SPLIT_CTES}
FROM (
    SELECT customer_id, date_sub('day', max(invoice_date), max(midpoint)) AS early_recency,
           count(DISTINCT invoice) AS early_frequency, sum(revenue) AS early_monetary
    FROM early GROUP BY customer_id
) FULL JOIN (
    SELECT customer_id,
           date_sub('day', max(invoice_date), max(max(invoice_date)) OVER ()) AS late_recency,
           count(DISTINCT invoice) AS late_frequency, sum(revenue) AS late_monetary
    FROM late GROUP BY customer_id
) USING (customer_id)
"""

RETENTION_LABEL_BALANCE = f"""
{_MIDPOINT_SPLIT_CTES}
SELECT max(midpoint) AS midpoint, count(*) AS early_line_count,
       (SELECT count(*) FROM late) AS late_line_count,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT customer_id) FILTER (returned) AS returned_count,
       count(DISTINCT customer_id) FILTER (NOT returned) AS not_returned_count
FROM (SELECT *, customer_id IN (SELECT customer_id FROM late) AS returned FROM early)
"""

CONFUSION_COUNTS = f"""
SELECT actual, predicted, count(customer_id) AS customer_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
LEFT JOIN ({RETENTION_FEATURES}) ON actual = returned AND predicted = (recency < 90)::INT
GROUP BY actual, predicted
"""

CLASS_PRECISION_RECALL = f"""
WITH cells AS ({CONFUSION_COUNTS}),
classes AS (
    SELECT actual AS label, customer_count AS hits,
           sum(customer_count) OVER (PARTITION BY actual) AS members,
           coalesce(hits / nullif(sum(customer_count) OVER (PARTITION BY predicted), 0), 0) AS p,
           coalesce(hits / nullif(members, 0), 0) AS r
    FROM cells
    QUALIFY actual = predicted
),
scores AS (SELECT *, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f FROM classes)
SELECT *, (SELECT sum(hits) / greatest(sum(members), 1) FROM scores) AS accuracy
FROM (
    SELECT label::VARCHAR AS row_name, p AS precision_score, r AS recall_score, f AS f1_score,
           members::BIGINT AS support
    FROM scores
    UNION ALL
    SELECT 'macro', avg(p), avg(r), avg(f), sum(members)::BIGINT FROM scores
    UNION ALL
    SELECT 'weighted', sum(p * members) / greatest(sum(members), 1),
           sum(r * members) / greatest(sum(members), 1),
           sum(f * members) / greatest(sum(members), 1), sum(members)::BIGINT
    FROM scores
)
"""

_SCORES = f"SELECT returned, total_quantity / (recency + 1) AS score FROM ({RETENTION_FEATURES})"

# AUC is the Mann-Whitney U divided by the positive-negative pair count; ties use the mean rank.
ROC_AREA = f"""
WITH ranked AS (
    SELECT returned,
           rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mean_rank
    FROM ({_SCORES})
),
totals AS (
    SELECT count(*) FILTER (returned = 1) AS p, count(*) FILTER (returned = 0) AS n,
           (sum(mean_rank * returned) - p * (p + 1) / 2) / nullif(p * n, 0) AS area
    FROM ranked
)
SELECT unnest(['stand_in', 'no_skill']) AS scorer, p AS positive_count, n AS negative_count,
       unnest([area, 0 * area + 0.5]) AS auc
FROM totals
"""

ROC_POINTS = f"""
WITH steps AS (
    SELECT score, sum(returned) AS p, sum(1 - returned) AS n FROM ({_SCORES}) GROUP BY score
),
points AS (
    SELECT (sum(n) OVER down)::BIGINT AS false_positives,
           (sum(p) OVER down)::BIGINT AS true_positives, score AS threshold
    FROM steps
    WINDOW down AS (ORDER BY score DESC)
    QUALIFY row_number() OVER down = 1 OR lead([p, n]) OVER down IS DISTINCT FROM [p, n]
    UNION ALL
    SELECT 0, 0, NULL
)
SELECT *, false_positives / (SELECT nullif(sum(n), 0) FROM steps) AS false_positive_rate,
       true_positives / (SELECT nullif(sum(p), 0) FROM steps) AS true_positive_rate
FROM points
"""
