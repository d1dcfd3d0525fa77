"""Job that refreshes all dashboard analyses in one run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.distributions import distribution_report_job
from tillroll.plans.maps import sales_map_job
from tillroll.plans.preparation import encode_countries_job, scale_measures_job
from tillroll.plans.quality import clean_lines_job, data_profile_job
from tillroll.plans.regression import order_value_model_job
from tillroll.plans.retention import retention_model_job
from tillroll.plans.sales import sales_report_job
from tillroll.plans.segmentation import customer_segmentation_job
from tillroll.retail.headlines import headline_figures
from tillroll.retail.segments import SEGMENT_COUNT
from tillroll.sources.publish import run_concurrently, write_table
from tillroll.workspace import resolve_output_folder

CONCURRENT_PAGES = 4


def dashboard_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = SEGMENT_COUNT,
) -> DataFrame:
    """Refresh the ten dashboard analyses, using ``k`` segments, and return the headline metrics.

    Each analysis overwrites its tables in a subfolder: ``retention``, ``order_value``,
    ``segments``, ``cleaning``, ``profile``, ``scaling``, ``distributions``, ``sales``, ``encoding``
    and ``map``. The returned ``headlines`` table is built from those outputs. Unreadable map shapes
    and an undefined ROC curve only cause a warning.
    """
    folder = resolve_output_folder(spark, output_dir)
    pages = {
        "retention": retention_model_job,
        "order_value": order_value_model_job,
        "segments": partial(customer_segmentation_job, k=k),
        "cleaning": clean_lines_job,
        "profile": data_profile_job,
        "scaling": scale_measures_job,
        "distributions": distribution_report_job,
        "sales": sales_report_job,
        "encoding": encode_countries_job,
        "map": sales_map_job,
    }
    jobs = {
        name: partial(job, spark, data_dir, f"{folder}/{name}")
        for name, job in pages.items()
    }
    run_concurrently(spark, jobs, CONCURRENT_PAGES)

    sources = [
        "profile/overview",
        "sales/sales_report",
        "distributions/top_country_shares",
        "retention/holdout_metrics",
        "order_value/holdout_metrics",
    ]
    metrics = headline_figures(
        *[spark.read.parquet(f"{folder}/{name}") for name in sources]
    )
    return write_table(metrics, folder, "headlines")
