"""Revenue map layers. Line items are aggregated first, then joined to map shapes by name."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import country_to_map_name
from tillroll.functions.numbers import nan_as_null, round_to_cents
from tillroll.operators.ordering import rank_all
from tillroll.operators.scaling import Scale
from tillroll.workspace import pin


class Viewport(NamedTuple):
    """A rectangular map extent, in degrees."""

    west: float
    south: float
    east: float
    north: float

    def shows_shape(self) -> Column:
        """Return whether a shape's bounding box overlaps or touches the viewport (false if missing)."""
        overlaps = (
            (nan_as_null("min_lon") <= self.east)
            & (nan_as_null("max_lon") >= self.west)
            & (nan_as_null("min_lat") <= self.north)
            & (nan_as_null("max_lat") >= self.south)
        )
        return F.coalesce(overlaps, F.lit(False))


EUROPE = Viewport(west=-25, south=34, east=45, north=72)


def build_revenue_layer(
    shapes: DataFrame, countries: DataFrame, merge_aliases: bool = True
) -> DataFrame:
    """Return each shape with its revenue, a ``shade`` on a linear colour scale and two display flags.

    ``countries`` holds ``total_revenue`` per ``country``. Revenue is summed across markets that map
    to the same shape, such as the United Kingdom and the Channel Islands. If ``merge_aliases`` is
    false, the shape has one row per market instead, with a ``country`` column.
    """
    market_revenue = countries.select(
        country_to_map_name(F.col("country")).alias("shape_name"),
        "country",
        "total_revenue",
    )
    if merge_aliases:
        market_revenue = market_revenue.groupBy("shape_name").agg(
            F.sum("total_revenue").alias("total_revenue")
        )
    layer = pin(shapes.join(market_revenue, "shape_name", "left"))
    colour_scale = Scale.minmax(
        *layer.agg(F.min("total_revenue"), F.max("total_revenue")).first()
    )
    return layer.select(
        *shapes.columns,
        *market_revenue.columns[1:],
        colour_scale.apply("total_revenue").alias("shade"),
        F.col("total_revenue").isNull().alias("no_data"),
        EUROPE.shows_shape().alias("in_europe"),
    )


def rank_expansion_candidates(
    shapes: DataFrame, valid_sales: DataFrame, viewport: Viewport = EUROPE
) -> DataFrame:
    """Rank the shapes in the viewport by ascending revenue, with their distinct customer counts."""
    market_metrics = valid_sales.groupBy(
        country_to_map_name(F.col("country")).alias("shape_name")
    ).agg(
        F.sum("revenue").alias("total_revenue"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    candidates = (
        shapes.filter(viewport.shows_shape())
        .select("shape_id", "shape_name")
        .join(market_metrics, "shape_name", "left")
        .fillna(0, ["total_revenue", "customer_count"])
    )
    return rank_all(candidates, [round_to_cents("total_revenue"), "shape_id"]).select(
        "shape_id", "shape_name", "place", "total_revenue", "customer_count"
    )


def find_unmapped_markets(shapes: DataFrame, valid_sales: DataFrame) -> DataFrame:
    """Return line count and revenue for countries with no matching shape, including null."""
    country_totals = valid_sales.groupBy("country").agg(
        F.count("*").alias("line_count"), F.sum("revenue").alias("total_revenue")
    )
    return country_totals.join(
        shapes,
        country_to_map_name(F.col("country")) == F.col("shape_name"),
        "left_anti",
    )
