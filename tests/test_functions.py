"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tillroll.functions import dates, labels, numbers, parsing
from tillroll.functions.holdout import in_holdout
from tillroll.plans.ingestion import EXTRA_DATE_FORMATS


def apply(spark, column_fn, inputs, dtype="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {dtype}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_parse_timestamp_accepts_default_formats(spark):
    expected = {
        "2024-03-07 09:05:30": datetime(2024, 3, 7, 9, 5, 30),
        " 2024-03-07t09:05:30 ": datetime(2024, 3, 7, 9, 5, 30),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "3/7/2024 9:05": datetime(2024, 3, 7, 9, 5),
        "12/31/2000 00:00": datetime(2000, 12, 31),
        "10Mar2024:02:05:30": datetime(2024, 3, 10, 2, 5, 30),
    }
    assert apply(spark, parsing.parse_timestamp, expected) == expected


def test_parse_timestamp_is_stricter_than_cast(spark):
    # Synthetic, deliberately malformed dates.
    malformed = [
        *[
            "2024",
            "2024-03",
            "2024-3-7",
            "2024-03-07T09:05",
            "2024-03-07 9:05",
            "0000-01-01",
        ],
        *[
            "2024-03-07 09:05:30.5",
            "2024-03-07 09:05:30Z",
            "2024-03-07\n",
            "\t2024-03-07",
        ],
        *[
            "2023-02-29",
            "2024-03-07 24:00",
            "2024-03-07 23:59:60",
            "13/1/2024 9:05",
            "3/7/2024",
        ],
        *[
            "7MAR2024:09:05:30",
            "07XYZ2024:09:05:30",
            "07ſEP2024:09:05:30",
            "２０２４-03-07",
            None,
        ],
    ]
    assert set(apply(spark, parsing.parse_timestamp, malformed).values()) == {None}


def test_parse_timestamp_with_extra_formats(spark):
    expected = {
        "3/7/2024": datetime(2024, 3, 7),
        "2024-03-10t02:30:00.000001 ": datetime(2024, 3, 10, 2, 30, 0, 1),
        "07mar2024:09:05:30.25": datetime(2024, 3, 7, 9, 5, 30, 250_000),
        "7.3.2024 (9:05)": datetime(2024, 3, 7, 9, 5),
        "2024-03-07": datetime(2024, 3, 7),
    }
    # Synthetic, deliberately malformed dates.
    expected |= dict.fromkeys(
        ["2/30/2024", "1/1/0000", "7x3x2024 (9:05)", "2024-03-07 09:05.5"]
    )
    expected |= dict.fromkeys(["2024-03-07 09:05:30.1234567", "07XYZ2024:09:05:30.1"])
    formats = [*EXTRA_DATE_FORMATS, "d.M.yyyy (H:mm)"]
    assert (
        apply(spark, lambda col: parsing.parse_timestamp(col, formats), expected)
        == expected
    )
    with pytest.raises(ValueError, match="needs a year"):
        parsing.parse_timestamp(F.col("value"), ["dd.MM.yy"])


def test_parse_integer(spark):
    expected = {" +17.00 ": 17, "-0": 0, "007": 7}
    expected |= {str(limit): limit for limit in (2**63 - 1, -(2**63))}
    expected |= dict.fromkeys(
        [str(2**63), "5.5", ".0", "1e3", "1,200", "3 pcs", "٣", "7\n", "-"]
    )
    assert apply(spark, parsing.parse_integer, expected) == expected


def test_parse_decimal(spark):
    expected = {" -4.25 ": -4.25, ".5": 0.5, "5.": 5.0, "+3": 3.0}
    expected |= dict.fromkeys(
        ["2.50d", "1e3", "4,25", "1.2.3", ".", "Infinity", "NaN", "£4", ""]
    )
    assert apply(spark, parsing.parse_decimal, expected) == expected


def test_parse_string_preserves_whitespace_and_maps_missing_values_to_null(spark):
    expected = {
        " a ": " a ",
        "\t": "\t",
        "na": "na",
        " NA ": None,
        "  ": None,
        "null": None,
    }
    assert apply(spark, parsing.parse_string, expected) == expected


def test_spreadsheet_timestamp_converts_serial_dates(spark):
    expected = {40179.333333333328: datetime(2010, 1, 1, 8), 1e300: None, -1e9: None}
    assert apply(spark, parsing.spreadsheet_timestamp, expected, "double") == expected


def test_elapsed_and_calendar_days_differ(spark):
    start = dates.wall_clock(datetime(2024, 3, 9, 23))
    days_df = spark.range(1).select(
        dates.elapsed_days(start, dates.wall_clock(datetime(2024, 3, 11, 1))),
        dates.elapsed_days(start, dates.wall_clock(datetime(2024, 3, 10, 23))),
        dates.calendar_days(start, date(2024, 3, 11)),
        dates.calendar_days(start, date(2024, 3, 1)),
    )
    assert tuple(days_df.first()) == (1, 1, 2, -8)


def test_round_half_even(spark):
    expected = {0.125: 0.12, 2.675: 2.68, 1.015: 1.01}
    assert apply(spark, numbers.round_half_even, expected, "double") == expected


def test_format_amount(spark):
    expected = {
        12345.6: "12,345.60",
        0.5: "0.50",
        -1234.567: "-1,234.57",
        -0.001: "0.00",
    }
    expected[None] = None
    assert apply(spark, numbers.format_amount, expected, "double") == expected


def test_format_currency_and_percent(spark):
    formatted = apply(
        spark, lambda col: numbers.format_amount(col, prefix="£"), [1234.5], "double"
    )
    assert formatted == {1234.5: "£1,234.50"}
    expected = {
        7.0: "7.0%",
        78.44: "78.4%",
        -0.26: "-0.3%",
        -1234.56: "-1234.6%",
        None: None,
    }
    assert apply(spark, numbers.format_percent, expected, "double") == expected


def test_quantity_band_is_null_for_fractions_between_bands(spark):
    expected = {
        -1.0: "return",
        5.0: "low",
        5.5: None,
        6.0: "normal",
        21.0: "high",
        None: None,
    }
    assert apply(spark, labels.quantity_band, expected, "double") == expected


def test_holdout_depends_on_key_and_seed_only(spark):
    def collect_holdout_ids(df, seed):
        return {row.id for row in df.filter(in_holdout("id", seed)).collect()}

    holdout_ids = collect_holdout_ids(spark.range(10_000, numPartitions=1), seed=10)
    assert abs(len(holdout_ids) - 2_000) <= 200
    assert (
        collect_holdout_ids(spark.range(10_000).repartition(7), seed=10) == holdout_ids
    )
    assert len(collect_holdout_ids(spark.range(10_000), seed=11) & holdout_ids) < 600
    with pytest.raises(ValueError):
        in_holdout("id", 1, share=1.5)
