"""DuckDB SQL for the customer RFM queries."""

from tillroll.plans.lines_sql import SALE_LINES, VALID_SALES
from tillroll.plans.quality_sql import SUMMARY_AGGREGATES

CUSTOMER_TOTALS = f"""
SELECT customer_id, max(invoice_date) AS last_purchase,
       date_sub('day', max(invoice_date), max(max(invoice_date)) OVER () + INTERVAL 1 DAY)
           AS recency,
       count(DISTINCT invoice) AS frequency, sum(revenue) AS monetary
FROM ({VALID_SALES})
GROUP BY customer_id
"""

CUSTOMER_RFM = (
    f"SELECT customer_id, recency, frequency, monetary FROM ({CUSTOMER_TOTALS})"
)

RFM_SUMMARY_STATS = f"""
SELECT measure, count(x) AS value_count, {SUMMARY_AGGREGATES}
FROM (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS measure,
           unnest([recency, frequency, monetary]) AS x
    FROM (({CUSTOMER_RFM}) UNION ALL SELECT NULL, NULL, NULL, NULL)
)
GROUP BY measure
"""

_Z_SCORES = ", ".join(f"""
    if(min({name}) OVER () = max({name}) OVER (), 0 * {name},
       ({name} - avg({name}) OVER ()) / stddev_samp({name}) OVER ()) AS z_{name}
    """ for name in ("recency", "frequency", "monetary"))

CUSTOMER_RFM_CALENDAR = f"""
SELECT *, {_Z_SCORES}
FROM (
    SELECT customer_id, DATE '2026-01-01' - max(invoice_date)::DATE AS recency,
           count(DISTINCT invoice) AS frequency, sum(revenue) AS monetary
    FROM ({SALE_LINES})
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
"""
