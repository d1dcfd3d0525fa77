"""Feature encoding and scaling for valid sales."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.retail.lines import filter_valid_sales
from tillroll.retail.preparation import CountryEncoder, MeasureScaler
from tillroll.sources.publish import publish_tables
from tillroll.sources.tables import read_lines


def encode_countries_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode and one-hot encode the ten most frequent countries.

    Writes ``encoded_lines`` (the valid sales in those countries) and ``country_codes``.
    Returns ``encoded_lines``.
    """
    encoder = CountryEncoder(filter_valid_sales(read_lines(spark, data_dir)))
    tables = {"encoded_lines": encoder.encoded_lines, "country_codes": encoder.codes}
    return publish_tables(spark, output_dir, tables)["encoded_lines"]


def scale_measures_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize and min-max scale the quantity, price and revenue of every valid sale.

    Writes ``scaled_lines``, ``scaling_summary`` and ``price_histograms``. Returns ``scaled_lines``.
    """
    scaler = _fit_scaler(spark, data_dir)
    tables = {
        "scaled_lines": scaler.scaled_lines,
        "scaling_summary": scaler.summary,
        "price_histograms": scaler.histograms,
    }
    return publish_tables(spark, output_dir, tables)["scaled_lines"]


def scaling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw, standardized and min-max scaled quantity, price and revenue."""
    return _fit_scaler(spark, data_dir).summary()


def scaled_price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the raw and scaled prices to show that scaling preserves the distribution's shape."""
    return _fit_scaler(spark, data_dir).histograms("price")


def _fit_scaler(spark: SparkSession, data_dir: str) -> MeasureScaler:
    return MeasureScaler(filter_valid_sales(read_lines(spark, data_dir)))
