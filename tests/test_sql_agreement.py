"""Test that every query with a SQL equivalent matches its DuckDB reference result."""

import pytest

from tests.awkward import COUNTRY_SHAPES, line
from tests.statements import SQL_BY_QUERY
from tests.support import assert_matches_sql, write_input
from tillroll.plans import distributions, maps, preparation, retention, segmentation

# These queries divide by a dispersion measure or range, which is zero for constant input.
SENSITIVE_TO_CONSTANTS = [
    preparation.scale_measures_job,
    preparation.scaling_summary,
    distributions.correlation_matrix,
    distributions.distribution_report_job,
    distributions.line_revenue_histogram,
    distributions.line_revenue_normal_curve,
    distributions.invoice_value_density,
    maps.sales_map_job,
    segmentation.customer_rfm_calendar,
    retention.roc_area,
    retention.roc_points,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql(spark, data, query):
    assert_matches_sql(query(spark, data), data, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_empty_input(spark, empty_data, query):
    assert_matches_sql(query(spark, empty_data), empty_data, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", SENSITIVE_TO_CONSTANTS)
def test_matches_sql_on_constant_input(spark, tmp_path, query):
    write_input(tmp_path, "country_shapes", COUNTRY_SHAPES)
    constant_lines = [
        line(index, customer_id=index, quantity=3, price=0.1) for index in range(7)
    ]
    data_dir = write_input(tmp_path, "invoice_lines", constant_lines)
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
