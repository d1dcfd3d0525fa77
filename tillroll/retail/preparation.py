"""Feature preprocessing for valid sales: country encoding and numeric scaling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import histograms
from tillroll.operators.encoding import (
    top_k_by_frequency,
    one_hot_encode,
    category_index,
)
from tillroll.operators.frequencies import STATISTICS, describe, build_frequency_table
from tillroll.operators.results import create_local_table
from tillroll.operators.scaling import (
    ColumnStats,
    Scale,
    minmax_scaled_columns,
    z_score_columns,
)
from tillroll.retail.distributions import line_frequencies
from tillroll.retail.lines import CORE_MEASURES


class CountryEncoder:
    """Encoder for the ``size`` most frequent countries in valid sales, indexed from 0 in name order."""

    def __init__(self, valid_sales: DataFrame, size: int = 10) -> None:
        self._valid = valid_sales
        self._size = size
        self.countries = sorted(
            row.country
            for row in top_k_by_frequency(valid_sales, "country", size).collect()
        )

    def codes(self) -> DataFrame:
        """Return the lookup table of countries and their codes."""
        rows = [
            {"country": name, "country_code": code}
            for code, name in enumerate(self.countries)
        ]
        return create_local_table(
            self._valid.sparkSession, rows, "country string, country_code int"
        )

    def encoded_lines(self) -> DataFrame:
        """Return line items for the selected countries, with the country code and one-hot columns."""
        return (
            self._valid.filter(F.col("country").isin(self.countries))
            .select("row_id", "country")
            .withColumn("country_code", category_index("country", self.countries))
            .withColumns(one_hot_encode("country_code", self._size, prefix="country"))
        )


class MeasureScaler:
    """Standard and min-max scaling of quantity, price and revenue, fitted in a single scan."""

    def __init__(self, valid_sales: DataFrame) -> None:
        self._valid = valid_sales
        self._frequencies = line_frequencies(valid_sales)
        summary_rows = describe(self._frequencies, CORE_MEASURES).collect()
        self._described = {row.measure: row for row in summary_rows}
        self._stats = {
            name: ColumnStats(
                *[self._described[name][field] for field in ColumnStats._fields]
            )
            for name in CORE_MEASURES
        }

    def scaled_lines(self) -> DataFrame:
        """Return the ``z_`` and ``minmax_`` columns for each line item."""
        scaled_columns = z_score_columns(self._stats) | minmax_scaled_columns(
            self._stats
        )
        return self._valid.withColumns(scaled_columns).select("row_id", *scaled_columns)

    def summary(self) -> DataFrame:
        """Return summary statistics for each measure's raw, standardized and min-max scaled values.

        Scaling is linear and order-preserving, so scaled statistics are derived from the raw ones.
        """
        rows = [
            {
                **raw_stats.asDict(),
                "scaling": scaling,
                "origin": scale.origin,
                "unit": scale.unit,
            }
            for measure, raw_stats in self._described.items()
            for scaling, scale in self._scales(measure).items()
        ]
        double_fields = ", ".join(
            f"{name} double" for name in [*STATISTICS, "origin", "unit"]
        )
        schema = f"measure string, scaling string, value_count bigint, {double_fields}"
        scaled_stats = {
            name: (F.col(name) - F.col("origin")) / F.col("unit") for name in STATISTICS
        }
        scaled_stats["std_dev"] = F.col("std_dev") / F.col("unit")
        stats_df = create_local_table(self._valid.sparkSession, rows, schema)
        return stats_df.withColumns(scaled_stats).drop("origin", "unit")

    def histograms(self, measure: str = "price", bin_count: int = 30) -> DataFrame:
        """Return histograms of one measure's raw, standardized and min-max scaled values."""
        measure_frequencies = self._frequencies.filter(F.col("measure") == measure)
        scaled_columns = {
            scaling: scale.apply("value")
            for scaling, scale in self._scales(measure).items()
        }
        scaled_frequencies = build_frequency_table(
            measure_frequencies, scaled_columns, "weight"
        )
        bin_layout = histograms.compute_fixed_bins(
            scaled_frequencies, [(scaling, bin_count) for scaling in scaled_columns]
        )
        bins = histograms.histogram(
            scaled_frequencies, bin_layout, keep_empty=True
        ).drop("percent")
        return bins.withColumnsRenamed(
            {"measure": "scaling", "frequency": "line_count"}
        )

    def _scales(self, measure: str) -> dict[str, Scale]:
        stats = self._stats[measure]
        return {
            "raw": Scale(0.0),
            "standard": Scale.standard(stats),
            "minmax": Scale.minmax(stats.min_value, stats.max_value),
        }
