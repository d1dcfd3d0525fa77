"""Revenue from valid sales by country for the world map."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillroll.retail import maps, sales
from tillroll.retail.lines import filter_valid_sales
from tillroll.sources.publish import write_table
from tillroll.sources.tables import SCHEMAS, read_lines, read_table
from tillroll.workspace import resolve_output_folder, pin

# Spark error conditions for missing or corrupt input.
_UNREADABLE_INPUT_ERRORS = ["PATH_NOT_FOUND", "FAILED_READ_FILE"]

log = logging.getLogger(__name__)


def sales_map_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a choropleth layer: aggregate revenue by country, join the shapes and scale colours.

    Writes ``revenue_by_country``, ``top_markets`` and ``map_layer``. Returns ``map_layer`` without
    its geometry. If the shapes are missing or corrupt, the job logs a warning and the layer is
    empty. Any other error reading them is raised after the two reports are written.
    """
    folder = resolve_output_folder(spark, output_dir)
    countries = sales.aggregate_revenue_by(
        filter_valid_sales(read_lines(spark, data_dir)), "country"
    )
    ranking = write_table(sales.rank_countries(countries), folder, "revenue_by_country")
    write_table(ranking.filter("place <= 3"), folder, "top_markets")
    try:
        shapes = pin(read_table(spark, data_dir, "country_shapes"))
    except (PySparkException, Py4JJavaError) as error:
        if not any(condition in str(error) for condition in _UNREADABLE_INPUT_ERRORS):
            raise
        log.warning(
            "There is no map, because the country shapes cannot be read: %s", error
        )
        shapes = spark.read.schema(SCHEMAS["country_shapes"]).parquet()
    layer = write_table(maps.build_revenue_layer(shapes, ranking), folder, "map_layer")
    return layer.select(
        "shape_id", "shape_name", "total_revenue", "shade", "no_data", "in_europe"
    )


def markets_per_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each shape's revenue by market, without merging country aliases."""
    countries = sales.aggregate_revenue_by(
        filter_valid_sales(read_lines(spark, data_dir)), "country"
    )
    shapes = read_table(spark, data_dir, "country_shapes").drop("geometry_wkb")
    layer = maps.build_revenue_layer(shapes, countries, merge_aliases=False)
    return layer.select("shape_id", "shape_name", "country", "total_revenue", "shade")


def europe_expansion_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shapes in the European view by ascending revenue to find expansion candidates."""
    valid_sales = filter_valid_sales(read_lines(spark, data_dir))
    return maps.rank_expansion_candidates(
        read_table(spark, data_dir, "country_shapes"), valid_sales
    )


def unmapped_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markets whose revenue is missing from the map because no shape name matches."""
    valid_sales = filter_valid_sales(read_lines(spark, data_dir))
    return maps.find_unmapped_markets(
        read_table(spark, data_dir, "country_shapes"), valid_sales
    )
