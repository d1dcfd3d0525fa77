"""Tests for job side outputs and edge cases."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests import awkward, brute_force
from tests.statements import SQL_BY_QUERY
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_input_rows,
    run_sql,
    write_input,
)
from tillroll import catalog
from tillroll.plans import (
    batch,
    behaviour,
    behaviour_sql,
    dashboard,
    distributions,
    distributions_sql,
    ingestion,
    lines,
    lines_sql,
    maps,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    regression,
    retention,
    sales,
    sales_sql,
    segmentation,
    summaries,
    summaries_sql,
)
from tillroll.retail import baskets

SIDE_OUTPUT_SQL = {
    quality.data_profile_job: {
        "overview": quality_sql.DATASET_OVERVIEW,
        "first_lines": f"{lines_sql.ALL_LINES} ORDER BY row_id LIMIT 10",
    },
    quality.clean_lines_job: {
        "missing_values": quality_sql.MISSING_VALUES,
        "rule_audit": quality_sql.CLEANING_AUDIT,
        "outlier_fences": quality_sql.OUTLIER_FENCES,
        "box_stats": quality_sql.BOX_PLOT_STATS,
    },
    preparation.encode_countries_job: {
        "country_codes": f"SELECT DISTINCT #2, #3 FROM ({preparation_sql.ENCODED_COUNTRIES})",
    },
    preparation.scale_measures_job: {
        "scaling_summary": preparation_sql.SCALING_SUMMARY
    },
    sales.sales_report_job: {"top_country_metrics": sales_sql.TOP_COUNTRY_METRICS},
    distributions.distribution_report_job: {
        "top_countries_by_mean_revenue": sales_sql.TOP_COUNTRIES_BY_MEAN_REVENUE,
        "top_country_shares": sales_sql.TOP_COUNTRY_SHARES,
        "correlation_matrix": distributions_sql.CORRELATION_MATRIX,
        "monthly_revenue": sales_sql.MONTHLY_REVENUE,
    },
    lines.split_line_subsets: {"line_subsets/subset=sales": lines_sql.SALE_LINES},
}


@pytest.mark.parametrize("job", SIDE_OUTPUT_SQL)
def test_side_outputs_match_reference_sql(spark, awkward_data, tmp_path, job):
    job(spark, awkward_data, f"{tmp_path}/new/folder")
    for name, sql in SIDE_OUTPUT_SQL[job].items():
        stored_df = spark.read.parquet(f"{tmp_path}/new/folder/{name}")
        assert_matches_sql(stored_df, awkward_data, sql)


def test_scaling_preserves_price_histogram_shape(spark, data):
    expected_sql = f"""
    SELECT unnest(['raw', 'standard', 'minmax']) AS scaling, bin_no, line_count
    FROM ({distributions_sql.LINE_HISTOGRAMS}) WHERE measure = 'price' AND bin_count = 30
    """
    bins_df = preparation.scaled_price_histograms(spark, data)
    assert_matches_sql(
        bins_df.select("scaling", "bin_no", "line_count"), data, expected_sql
    )
    edges_df = bins_df.filter("scaling = 'minmax'").selectExpr(
        "min(lower_edge)", "max(upper_edge)"
    )
    assert_same_rows(edges_df, [(0.0, 1.0)])


def test_publish_overwrites_only_target_table(spark, tiny_data, awkward_data, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("kept")
    summaries.publish_top_products(spark, tiny_data, str(tmp_path))
    summaries.publish_top_products(spark, awkward_data, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/top_products")
    assert_matches_sql(stored_df, awkward_data, summaries_sql.TOP_PRODUCTS)
    assert unrelated_file.read_text() == "kept"


def test_map_layer_preserves_geometry(spark, awkward_data, tmp_path):
    maps.sales_map_job(spark, awkward_data, str(tmp_path))
    layer_df = spark.read.parquet(f"{tmp_path}/map_layer").select(
        "shape_id", "geometry_wkb"
    )
    assert dict(layer_df.collect()) == {
        s["shape_id"]: s["geometry_wkb"] for s in awkward.COUNTRY_SHAPES
    }


@pytest.mark.parametrize("damaged", [False, True])
def test_map_job_writes_country_reports_when_shapes_are_unreadable(
    spark, tmp_path, caplog, damaged
):
    data_dir = write_input(tmp_path, "invoice_lines", awkward.EDGE_LINES)
    if damaged:
        # Simulate a corrupt Parquet file.
        (tmp_path / "country_shapes.parquet").write_bytes(b"not a Parquet file")
    assert maps.sales_map_job(spark, data_dir, f"{tmp_path}/out").isEmpty()
    assert "shapes cannot be read" in caplog.text
    revenue_df = spark.read.parquet(f"{tmp_path}/out/revenue_by_country")
    lines_only_dir = write_input(
        tmp_path / "intact", "invoice_lines", awkward.EDGE_LINES
    )
    assert_matches_sql(revenue_df, lines_only_dir, sales_sql.REVENUE_BY_COUNTRY)
    top_markets_df = spark.read.parquet(f"{tmp_path}/out/top_markets").select(
        "place", "country"
    )
    assert_same_rows(
        top_markets_df, [(1, "Tie A"), (2, "Tie B"), (3, "United Kingdom")]
    )


def test_map_job_propagates_unrelated_errors(
    spark, awkward_data, tmp_path, monkeypatch
):
    original_pin = maps.pin
    monkeypatch.setattr(
        maps, "pin", lambda df: original_pin(df.selectExpr("raise_error('made up')"))
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="made up"):
        maps.sales_map_job(spark, awkward_data, str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "revenue_by_country",
        "top_markets",
    ]


@pytest.mark.parametrize("huge_from", [1, 20])
def test_huge_basket_threshold_does_not_change_suggestions(
    spark, tiny_data, monkeypatch, huge_from
):
    monkeypatch.setattr(baskets, "HUGE_BASKET_PRODUCTS", huge_from)
    suggestions_df = behaviour.cross_sell_job(spark, tiny_data)
    assert_matches_sql(suggestions_df, tiny_data, behaviour_sql.CROSS_SELL_SUGGESTIONS)


def test_basket_with_all_products_avoids_pair_explosion(spark, tmp_path):
    rows = [awkward.line(n, invoice="all", stock_code=f"{n:05}") for n in range(50_000)]
    data_dir = write_input(tmp_path, "invoice_lines", rows)
    suggestions_df = behaviour.cross_sell_job(spark, data_dir)
    assert suggestions_df.count() == 500_000
    partners = suggestions_df.filter("stock_code = '00003'").orderBy("place").collect()
    assert [int(row.partner_code) for row in partners] == [0, 1, 2, *range(4, 11)]


@pytest.fixture
def most_pairs_in_a_task(spark, tmp_path, monkeypatch):
    """Provide a helper that validates basket suggestions and returns the max pairs per partition."""
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 1000)
    partition_counts = []
    original_first_partners = baskets._first_partners

    def record_partition_counts(pairs_df, group_key, k):
        partition_ids_df = pairs_df.selectExpr("spark_partition_id() AS task")
        partition_counts.extend(partition_ids_df.groupBy("task").count().collect())
        return original_first_partners(pairs_df, group_key, k)

    def measure_max_partition_size(orders):
        items = [
            (str(invoice), code)
            for invoice, codes in enumerate(orders)
            for code in codes
        ]
        rows = [
            awkward.line(n, invoice=inv, stock_code=code)
            for n, (inv, code) in enumerate(items)
        ]
        data_dir = write_input(tmp_path, "invoice_lines", rows)
        suggestions_df = behaviour.cross_sell_job(spark, data_dir)
        assert_matches_sql(
            suggestions_df, data_dir, behaviour_sql.CROSS_SELL_SUGGESTIONS
        )
        return max(row["count"] for row in partition_counts)

    monkeypatch.setattr(baskets, "_first_partners", record_partition_counts)
    return measure_max_partition_size


@pytest.mark.parametrize("basket_count", [25, 100])
def test_pairs_per_task_stay_bounded_as_basket_count_grows(
    most_pairs_in_a_task, basket_count
):
    orders = [[f"{basket}-{n}" for n in range(20)] for basket in range(basket_count)]
    assert most_pairs_in_a_task(orders) <= 1500


def test_skewed_product_pairs_are_distributed_across_tasks(most_pairs_in_a_task):
    assert most_pairs_in_a_task([["bag", str(n)] for n in range(6000)]) <= 2000


@pytest.mark.usefixtures("as_if_large")
def test_suggestions_break_ties_by_code_point_with_many_products(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(baskets, "HUGE_BASKET_PRODUCTS", 12)
    codes = [
        "\U0001f381",
        "\uff21",
        "\u00e9",
        "e\u0301",
        "a ",
        "a",
        "B",
        "9",
        "10",
        " a",
        " ",
        "",
    ]
    orders = {
        "huge": [*codes[2:], "x", "y", "z"],
        "ordinary": codes,
        "small": ["z", codes[0]],
    }
    items = [(invoice, code) for invoice, basket in orders.items() for code in basket]
    rows = [
        awkward.line(n, invoice=inv, stock_code=code)
        for n, (inv, code) in enumerate(items)
    ]
    data_dir = write_input(tmp_path, "invoice_lines", rows)
    suggestions_df = behaviour.cross_sell_job(spark, data_dir)
    assert_matches_sql(suggestions_df, data_dir, behaviour_sql.CROSS_SELL_SUGGESTIONS)


def test_dashboard_metrics_match_standalone_queries(spark, tiny_data, tmp_path):
    metrics_df = dashboard.dashboard_refresh_job(spark, tiny_data, str(tmp_path), k=3)
    assert spark.read.parquet(f"{tmp_path}/segments/segment_centres").count() == 3
    assert len(list(tmp_path.iterdir())) == 11

    counts = (
        quality.dataset_overview(spark, tiny_data).drop("column_count").first().asDict()
    )
    amount_rows = [
        ("overview", item, float(count), f"{count:,}") for item, count in counts.items()
    ]
    for section, item, _, amount in run_sql(tiny_data, sales_sql.SALES_REPORT)[1]:
        formatted = f"{amount:,.0f}" if item == "max_quantity" else f"£{amount:,.2f}"
        amount_rows += [(section, item, amount, formatted)] if section == "kpi" else []
    for country, *_, share in run_sql(tiny_data, sales_sql.TOP_COUNTRY_SHARES)[1]:
        amount_rows.append(("market_share", country, share, f"{share:.1f}%"))
    scores = {
        "accuracy": retention.retention_holdout_metrics(spark, tiny_data)
        .first()
        .accuracy,
        "r_squared": regression.order_value_holdout_metrics(spark, tiny_data)
        .first()
        .r_squared,
    }
    model_rows = [
        ("model", item, None, None, score, f"{score:.1%}")
        for item, score in scores.items()
    ]
    assert_same_rows(
        metrics_df, [(*row, None, None) for row in amount_rows] + model_rows
    )


def test_batch_analysis_matches_standalone_queries(
    spark, tiny_data, sample_data, tmp_path
):
    files = read_input_rows(sample_data, "csv_files")
    records = [
        line
        for file in files
        for line in brute_force.parse_csv_lines(file["file_bytes"])
    ]
    indexed_records = [
        {"row_id": row_id, **line} for row_id, line in enumerate(records)
    ]
    parsed_dir = write_input(tmp_path, "invoice_lines", indexed_records)
    output_dir = f"{tmp_path}/out"

    batch.batch_analysis_job(spark, tiny_data, output_dir, as_of=date(2030, 1, 1))
    result_df = batch.batch_analysis_job(spark, sample_data, output_dir)

    sql_by_table = {
        "country_summary": summaries_sql.COUNTRY_SUMMARY,
        "product_summary": summaries_sql.TOP_PRODUCTS,
        "reports/top_markets": summaries_sql.TOP_MARKET_LISTING,
        "reports/regions": summaries_sql.REGION_REPORT,
        "reports/summary_statistics": distributions_sql.SALES_SUMMARY_STATS,
        "reports/revenue_histogram": distributions_sql.LINE_REVENUE_HISTOGRAM,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(spark.read.parquet(f"{output_dir}/{name}"), parsed_dir, sql)
    columns, expected_sales = run_sql(parsed_dir, lines_sql.SALES_WITH_COUNTRY_TOTALS)
    stored_df = spark.read.parquet(f"{output_dir}/lines/sales").select(
        *[name for name, _ in columns[1:]]
    )
    assert_same_rows(stored_df, [row[1:] for row in expected_sales])

    countries = summaries.country_summary(spark, parsed_dir).collect()
    products = summaries.publish_top_products(spark, parsed_dir).collect()
    clusters = segmentation.rfm_clusters_with_distance(spark, parsed_dir).collect()
    assert_same_rows(spark.read.parquet(f"{output_dir}/rfm_clusters"), clusters)
    assert_same_rows(
        result_df,
        [
            ("country_summary", c.country, None, None, None, c.total_revenue, None)
            for c in countries
        ]
        + [
            ("product_summary", None, *p[1:3], None, p.total_revenue, None)
            for p in products
        ]
        + [
            ("rfm_clusters", None, None, None, c[0], c.z_monetary, c.cluster_id)
            for c in clusters
        ],
    )


# Expected row counts for queries that have no reference SQL and return rows on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_country_reach": 1,
    "approx_value_quartiles": 5,
    "cluster_variance_explained": 4,
    "correlation_tests": 25,
    "dashboard_refresh_job": 9,
    "import_and_profile_job": 12,
    "line_revenue_anova": 1,
    "line_revenue_regression": 5,
    "order_value_coefficients": 8,
    "order_value_durbin_watson": 1,
    "order_value_fit_stats": 1,
    "order_value_holdout_metrics": 1,
    "order_value_residual_diagnostics": 1,
    "order_value_training_coefficients": 8,
    "retention_class_report": 4,
    "retention_coefficients": 8,
    "retention_holdout_metrics": 1,
    "retention_roc_curves": 3,
    "silhouette_scores": 1,
}
QUERIES_TESTED_ELSEWHERE = {*SQL_BY_QUERY, ingestion.load_first_available_source}
OTHER_QUERIES = [
    query
    for query in catalog.queries().values()
    if query not in QUERIES_TESTED_ELSEWHERE
]


@pytest.mark.parametrize("query", OTHER_QUERIES)
def test_empty_input_returns_zero_or_null_metrics(spark, empty_data, query):
    rows = query(spark, empty_data).collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(query.__name__, 0)
    assert all(isinstance(value, str) or not value for row in rows for value in row)
