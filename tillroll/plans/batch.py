"""End-to-end batch pipeline, from CSV exports to published tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import line_rules
from tillroll.operators.covariance import correlations
from tillroll.operators.histograms import fit_normal_curve
from tillroll.operators.results import union_with_label
from tillroll.plans.ingestion import read_csv_files
from tillroll.plans.segmentation import REPORTING_DAY
from tillroll.retail import distributions, summaries
from tillroll.retail.batch_clusters import BatchClusters
from tillroll.retail.customers import rfm_as_of
from tillroll.retail.lines import ALL_MEASURES, enrich
from tillroll.retail.revenue_models import LineRevenueModel
from tillroll.sources.publish import TableSource, publish_tables, write_table
from tillroll.workspace import resolve_output_folder


def batch_analysis_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = REPORTING_DAY,
) -> DataFrame:
    """Import the CSV exports, build the sales reports and publish three tables.

    Publishes ``country_summary``, ``product_summary`` (top 25) and ``rfm_clusters``, and returns a
    union of their rows. Imported lines and their subsets are written to ``lines/``, so the files
    are parsed only once. Reports are written to ``reports/``.
    """
    folder = resolve_output_folder(spark, output_dir)
    enriched = enrich(
        write_table(read_csv_files(spark, data_dir), folder, "lines/imported")
    )
    sales = enriched.filter(line_rules.is_sale())
    countries = write_table(
        summaries.summarize_countries(sales), folder, "country_summary"
    )
    tables = {
        "rfm_clusters": lambda: BatchClusters(rfm_as_of(sales, as_of)).customers(),
        "product_summary": summaries.top_k_products(
            summaries.summarize_products(sales)
        ),
        **{
            f"reports/{name}": report
            for name, report in _build_reports(sales, countries).items()
        },
        "lines/sales": lambda: summaries.with_country_totals(sales, countries),
        "lines/returns": enriched.filter(~line_rules.is_sale()),
        "lines/customers_known": enriched.filter(line_rules.has_customer()),
    }
    published = publish_tables(spark, folder, tables)
    return _union_published_tables(
        countries, published["product_summary"], published["rfm_clusters"]
    )


def _build_reports(sales: DataFrame, countries: DataFrame) -> dict[str, TableSource]:
    regression = LineRevenueModel(sales)
    return {
        "summary_statistics": lambda: distributions.summarize_measures(sales),
        "revenue_histogram": lambda: distributions.revenue_histogram(sales),
        "revenue_normal_curve": lambda: fit_normal_curve(sales, "revenue"),
        "correlations": lambda: correlations(sales, ALL_MEASURES),
        "regression_coefficients": regression.coefficients,
        "regression_anova": regression.anova,
        "top_markets": summaries.top_k_markets(countries),
        "top_markets_by_region": summaries.summarize_top_markets_by_region(countries),
        "regions": summaries.summarize_regions(countries),
    }


def _union_published_tables(
    countries: DataFrame, products: DataFrame, clusters: DataFrame
) -> DataFrame:
    revenue = F.col("total_revenue").alias("amount")
    spend = F.col("z_monetary").alias("amount")
    tables = {
        "country_summary": countries.select("country", revenue),
        "product_summary": products.select("category", "description", revenue),
        "rfm_clusters": clusters.select("customer_id", "cluster_id", spend),
    }
    return union_with_label(tables, "table_name").select(
        "table_name",
        "country",
        "category",
        "description",
        "customer_id",
        "amount",
        "cluster_id",
    )
