"""Customer RFM metrics, segmentation and clustering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.retail import segments
from tillroll.retail.batch_clusters import BatchClusters
from tillroll.retail.customers import describe_rfm, rfm_as_of, rfm_at_snapshot
from tillroll.retail.lines import filter_sale_lines, filter_valid_sales
from tillroll.retail.migration import (
    SegmentModel,
    move_counts,
    compute_segment_migration,
)
from tillroll.retail.retention import MidpointSplit
from tillroll.retail.segment_names import name_segments, with_segment_name
from tillroll.retail.segments import SEGMENT_COUNT, Segmentation
from tillroll.sources.publish import publish_tables, write_table
from tillroll.sources.tables import read_lines
from tillroll.workspace import resolve_output_folder, pin

# Default as-of date for calendar recency. Pass as_of=None to use the current date.
REPORTING_DAY = date(2026, 1, 1)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value as of the end of the period."""
    return rfm_at_snapshot(filter_valid_sales(read_lines(spark, data_dir)))


def rfm_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for recency, frequency and monetary value across customers."""
    return describe_rfm(customer_rfm(spark, data_dir))


def customer_segmentation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = SEGMENT_COUNT,
) -> DataFrame:
    """Cluster customers into ``k`` segments (2 to 8) by recency, frequency and monetary value.

    Writes ``customer_segments``, ``segment_centres``, ``segment_profiles`` and ``rfm_summary``,
    plus ``elbow_curve`` and ``silhouette_sweep`` to help choose ``k``. Returns
    ``customer_segments`` without the ``segment_name`` column.
    """
    rfm = customer_rfm(spark, data_dir)
    segmentation = Segmentation(rfm, k, other_counts=segments.ELBOW_COUNTS)
    tables = {
        "silhouette_sweep": segmentation.silhouette_sweep,
        "rfm_summary": lambda: describe_rfm(rfm),
        "customer_segments": lambda: with_segment_name(
            segmentation.customers(), segmentation
        ),
        "segment_profiles": lambda: name_segments(segmentation),
        "segment_centres": segmentation.centres,
        "elbow_curve": segmentation.elbow,
    }
    return publish_tables(spark, output_dir, tables)["customer_segments"].drop(
        "segment_name"
    )


def segment_migration_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = SEGMENT_COUNT,
) -> DataFrame:
    """Fit segments on the first half of the period and track customer migration in the second.

    Saves the centroids and scaling parameters as ``segment_model`` and reloads it to assign
    segments. Writes ``customer_moves`` and ``move_counts``. Returns ``customer_moves``.
    """
    folder = resolve_output_folder(spark, output_dir)
    rfm = pin(
        MidpointSplit(filter_valid_sales(read_lines(spark, data_dir))).rfm_per_half()
    )
    SegmentModel.learn(rfm.filter("half = 'early'"), k).save(
        spark, f"{folder}/segment_model"
    )
    model = SegmentModel.load(spark, f"{folder}/segment_model")
    transitions = write_table(
        compute_segment_migration(rfm, model), folder, "customer_moves"
    )
    write_table(move_counts(transitions), folder, "move_counts")
    return transitions


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers for each k from 1 to 10 and return the within-cluster sum of squares."""
    return Segmentation(
        customer_rfm(spark, data_dir), other_counts=segments.ELBOW_COUNTS
    ).elbow()


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers for each k from 2 to 8 and return the silhouette scores."""
    rfm = customer_rfm(spark, data_dir)
    return Segmentation(rfm, other_counts=segments.SEGMENT_COUNTS).silhouette_sweep()


def silhouette_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the activity groups (recent/lapsed by frequent/occasional)."""
    return segments.compute_grouping_silhouette(
        customer_rfm(spark, data_dir), segments.activity_groups()
    )


def segment_profiles(
    spark: SparkSession, data_dir: str, k: int = SEGMENT_COUNT
) -> DataFrame:
    """Report each customer segment's size and mean recency, frequency and monetary value."""
    return Segmentation(customer_rfm(spark, data_dir), k).profiles()


def name_customer_segments(
    spark: SparkSession, data_dir: str, k: int = SEGMENT_COUNT
) -> DataFrame:
    """Assign marketing names to the customer segments: VIP, at risk, new and occasional."""
    return name_segments(Segmentation(customer_rfm(spark, data_dir), k))


def segment_scatter_points(
    spark: SparkSession, data_dir: str, k: int = SEGMENT_COUNT
) -> DataFrame:
    """Return frequency vs. monetary value scatter plot points for customers and their centroids."""
    return Segmentation(customer_rfm(spark, data_dir), k).scatter_points()


def segment_revenue_by_country(
    spark: SparkSession, data_dir: str, k: int = SEGMENT_COUNT
) -> DataFrame:
    """Break down each country's revenue by customer segment."""
    valid_sales = filter_valid_sales(read_lines(spark, data_dir))
    return Segmentation(rfm_at_snapshot(valid_sales), k).revenue_by_country(valid_sales)


def customer_rfm_calendar(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORTING_DAY
) -> DataFrame:
    """Compute and standardize customer RFM metrics from the sale lines as of a calendar date."""
    return rfm_as_of(filter_sale_lines(read_lines(spark, data_dir)), as_of)


def rfm_clusters_with_distance(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORTING_DAY
) -> DataFrame:
    """Cluster customers on calendar RFM and return each customer's distance to their centroid."""
    return BatchClusters(customer_rfm_calendar(spark, data_dir, as_of)).customers()


def cluster_diagnostics(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORTING_DAY
) -> DataFrame:
    """Report each calendar RFM cluster's size, centroid, dispersion, radius and nearest cluster."""
    return BatchClusters(customer_rfm_calendar(spark, data_dir, as_of)).diagnostics()


def cluster_variance_explained(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORTING_DAY
) -> DataFrame:
    """Report how much of each measure's variance the calendar RFM clusters explain."""
    return BatchClusters(
        customer_rfm_calendar(spark, data_dir, as_of)
    ).variance_explained()
