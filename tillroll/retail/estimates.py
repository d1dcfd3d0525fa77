"""Sketch-based estimates for exploring data when exact aggregation is too expensive.

Each scan task builds sketches of a few hundred kilobytes. They are merged in two stages, first
into ``MERGE_GROUPS`` groups, so that no single task has to merge the output of every scan task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.operators.frequencies import QUARTILES
from tillroll.operators.outliers import iqr_fences
from tillroll.operators.results import aggregate_rows, create_local_table, union_by_name
from tillroll.retail.lines import CORE_MEASURES

MERGE_GROUPS = 1024

# A theta sketch of 2 ** 14 hashes is exact up to that cardinality, with about 0.8% error above it.
THETA_BITS = 14

# A KLL sketch of this size has a normalized rank error of about 0.01%.
KLL_SIZE = 8192

_DISTINCT_COUNT_COLUMNS = {
    "customer_estimate": "customer_id",
    "invoice_estimate": "invoice",
    "product_estimate": "stock_code",
}


def estimate_distinct_counts_by_country(lines: DataFrame) -> DataFrame:
    """Estimate distinct customers, invoices and products per country and overall (``all``).

    The lines are scanned once, and the overall row merges the per-country sketches. Theta sketches
    keep the smallest hashes, so duplicates and row order do not affect the estimates.
    """
    # Hash the keys first: a sketch would skip the empty string, which counts as a value here.
    hashes = [
        F.when(F.isnotnull(key), F.xxhash64(key)).alias(name)
        for name, key in _DISTINCT_COUNT_COLUMNS.items()
    ]
    sketches = _group_by_with_salt(lines.select("country", *hashes), "country").agg(
        F.count("*").alias("line_count"),
        *[
            F.theta_sketch_agg(name, THETA_BITS).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ],
    )
    scope = F.explode(F.lit(["country", "all"]))
    overall_placeholder = create_local_table(
        lines.sparkSession, [{"scope": "all"}], "scope string"
    )
    return (
        union_by_name(sketches.withColumn("scope", scope), overall_placeholder)
        .groupBy(
            "scope",
            F.when(F.col("scope") == "country", F.col("country")).alias("country"),
        )
        .agg(
            F.zeroifnull(F.sum("line_count")).alias("line_count"),
            *[
                F.theta_sketch_estimate(F.theta_union_agg(name, THETA_BITS)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ],
        )
    )


def estimate_value_quartiles(valid_sales: DataFrame) -> DataFrame:
    """Estimate quartiles and outlier fences for line, invoice and customer values.

    KLL sketches are randomized, so estimates can vary between runs within their error bounds.
    """
    keys = {"invoice_total": "invoice", "customer_total": "customer_id"}
    totals = valid_sales.groupingSets(
        [[key] for key in keys.values()], *keys.values()
    ).agg(
        *[
            F.when(F.isnotnull(key), F.sum("revenue")).alias(name)
            for name, key in keys.items()
        ]
    )
    estimates = union_by_name(
        _estimate_quartiles(valid_sales, CORE_MEASURES),
        _estimate_quartiles(totals, list(keys)),
    )
    lower, upper = iqr_fences(F.col("q1"), F.col("q3"))
    return estimates.withColumns({"lower_fence": lower, "upper_fence": upper})


def _estimate_quartiles(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    values = df.select(*[F.col(measure).cast("double") for measure in measures])
    sketches = _group_by_with_salt(values).agg(
        *[
            F.kll_sketch_agg_double(measure, KLL_SIZE).alias(measure)
            for measure in measures
        ]
    )
    rows = []
    for measure in measures:
        sketch = F.kll_merge_agg_double(measure, KLL_SIZE)
        count = F.kll_sketch_get_n_double(sketch)
        quartiles = {
            name: F.when(count > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(p)))
            for name, p in QUARTILES.items()
        }
        rows.append({"measure": F.lit(measure), "value_count": count, **quartiles})
    return aggregate_rows(sketches, rows)


def _group_by_with_salt(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` and a salt that is constant per partition, so it adds no extra sketches."""
    return df.withColumn("_salt", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        *keys, "_salt"
    )
