"""Tests comparing sketch-based estimates with exact counts and ranks."""

import math

import numpy as np
import pytest

from tests.support import assert_same_rows, run_sql, run_sql_to_pandas
from tillroll.plans.estimates import approx_country_reach, approx_value_quartiles
from tillroll.plans.estimates_sql import EXACT_COUNTRY_REACH
from tillroll.plans.lines_sql import VALID_SALES
from tillroll.retail.estimates import (
    estimate_distinct_counts_by_country,
    estimate_value_quartiles,
)


def test_distinct_counts_are_exact_at_low_cardinality(spark, data):
    assert_same_rows(
        approx_country_reach(spark, data), run_sql(data, EXACT_COUNTRY_REACH)[1]
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    lines_df = spark.range(300_000).selectExpr(
        "'UK' AS country",
        "id AS customer_id",
        "string(id div 3) AS invoice",
        "'p' AS stock_code",
    )
    baseline = (
        estimate_distinct_counts_by_country(lines_df).drop("line_count").collect()
    )
    for _, _, *estimates in baseline:
        assert estimates == pytest.approx([300_000, 100_000, 1], rel=0.04)
    assert_same_rows(
        estimate_distinct_counts_by_country(
            lines_df.union(lines_df).repartition(5)
        ).drop("line_count"),
        baseline,
    )


def test_quartile_rank_error_is_within_tolerance(spark, data):
    sales_pdf = run_sql_to_pandas(data, VALID_SALES)
    values_by_measure = {
        name: sales_pdf[name] for name in ("quantity", "price", "revenue")
    }
    values_by_measure["invoice_total"] = sales_pdf.groupby("invoice").revenue.sum()
    values_by_measure["customer_total"] = sales_pdf.groupby("customer_id").revenue.sum()
    rows = approx_value_quartiles(spark, data).collect()
    assert sorted(row.measure for row in rows) == sorted(values_by_measure)
    for measure, n, q1, median, q3, lower_fence, upper_fence in rows:
        sorted_values = np.sort(values_by_measure[measure])
        assert n == len(sorted_values)
        assert (lower_fence, upper_fence) == pytest.approx(
            (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        )
        for p, estimate in ((0.25, q1), (0.5, median), (0.75, q3)):
            min_index = math.floor((p - 0.001) * n) - 1
            max_index = math.ceil((p + 0.001) * n)
            assert (
                sorted_values[min_index] - 1e-9
                <= estimate
                <= sorted_values[max_index] + 1e-9
            )


def test_quartiles_stay_within_tolerance_after_merging_saturated_sketches(spark):
    row_count = 1_000_003
    revenue_expr = f"double(id * 7919 % {row_count}) AS revenue"
    sales_df = spark.range(row_count, numPartitions=40).selectExpr(
        "'A' AS invoice",
        "1 AS customer_id",
        "1 AS quantity",
        "1 AS price",
        revenue_expr,
    )
    row = estimate_value_quartiles(sales_df).where("measure = 'revenue'").first()
    assert row.value_count == row_count
    expected = [row_count / 4, row_count / 2, 3 * row_count / 4]
    assert [row.q1, row.median_value, row.q3] == pytest.approx(
        expected, abs=row_count / 2000
    )
