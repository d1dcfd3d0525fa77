"""Strict parsing of imported strings into typed values. Malformed input becomes null.

Spark's casts are too permissive for ingestion (``2.50d``, ``1e5``, a bare year), so each parser
validates the format first and leaves only range checks, such as 30 February, to the cast.
"""

import re
import string
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.dates import wall_clock

# Strings that represent missing values in exports.
MISSING_MARKERS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan"]

MONTH_NAMES = [
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
]

_INTEGER_PATTERN = r"^[+-]?\d+(\.0*)?\z"
_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
_YEAR_FIRST_PATTERN = r"^\d{4}-\d\d-\d\d([ Tt]\d\d:\d\d:\d\d| \d\d:\d\d)?\z"
_MONTH_FIRST_PATTERN = r"^(\d\d?)/(\d\d?)/(\d{4}) (\d\d?:\d\d)\z"
_NAMED_MONTH_PATTERN = r"^\d\d[A-Za-z]{3}\d{4}:\d\d:\d\d:\d\d\z"

# Regex capture group for each date format token.
_FORMAT_FIELDS = {
    "yyyy": r"(?<year>(?!0000)\d{4})",
    "MMM": r"(?<month>[a-z]{3})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
    "HH": r"(?<hour>\d\d)",
    "H": r"(?<hour>\d\d?)",
    "mm": r"(?<minute>\d\d)",
    "ss": r"(?<second>\d\d)",
    "S": r"(?<fraction>\d{1,6})",
}

_SPREADSHEET_EPOCH = datetime(1899, 12, 30)
_SECONDS_PER_DAY = 86_400


def is_missing(text: Column) -> Column:
    """Check whether the text is null, blank or a missing-value marker."""
    # ``isin`` would generate so much code per column that the JVM stops compiling the stage.
    return text.isNull() | F.array_contains(F.lit(MISSING_MARKERS), F.trim(text))


def parse_string(text: Column) -> Column:
    """Return the text unchanged, or null if it represents a missing value."""
    return F.when(~is_missing(text), text)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer. A zero fractional part, as in ``17.0``, is accepted."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(_INTEGER_PATTERN),
        F.substring_index(trimmed, ".", 1).try_cast("bigint"),
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double, rejecting exponents, units and thousands separators."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DECIMAL_PATTERN), trimmed.try_cast("double"))


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a ``timestamp_ntz`` using six built-in formats and any extra ``formats``.

    The built-in formats are ``2024-03-07 09:05:30``, ``2024-03-07T09:05:30``, ``2024-03-07 09:05``,
    ``2024-03-07``, ``3/7/2024 9:05`` (month first) and ``07MAR2024:09:05:30``.

    Extra formats use the tokens ``yyyy``, ``MMM`` (month name), ``MM``, ``dd``, ``HH``, ``mm``,
    ``ss`` and ``S`` (one to six fractional digits). ``M``, ``d`` and ``H`` match one or two digits.
    Other characters are literals. Matching is case-insensitive, and the first format that parses
    successfully is used.
    """
    trimmed = F.trim(text)
    year_first = (
        F.when(
            trimmed.rlike(_YEAR_FIRST_PATTERN),
            F.replace(trimmed, F.lit("t"), F.lit("T")),
        )
        .when(
            trimmed.rlike(_MONTH_FIRST_PATTERN),
            F.regexp_replace(trimmed, _MONTH_FIRST_PATTERN, "$3-$1-$2 $4"),
        )
        .when(trimmed.rlike(_NAMED_MONTH_PATTERN), _named_month_as_year_first(trimmed))
    )
    # The cast accepts year 0, which is not a valid calendar year.
    parsed = F.when(~trimmed.contains("0000"), year_first.try_cast("timestamp_ntz"))
    return F.coalesce(
        parsed, *[_parse_format(trimmed, date_format) for date_format in formats]
    )


def _named_month_as_year_first(text: Column) -> Column:
    date_part = F.concat_ws(
        "-", text.substr(6, 4), _month_number(text.substr(3, 3)), text.substr(1, 2)
    )
    return F.concat_ws(" ", date_part, text.substr(11, 8))


def _month_number(month_name: Column) -> Column:
    upper_name = F.translate(month_name, string.ascii_lowercase, string.ascii_uppercase)
    return F.array_position(F.lit(MONTH_NAMES), upper_name).cast("string")


def _parse_format(text: Column, date_format: str) -> Column:
    tokens = re.findall("|".join([*_FORMAT_FIELDS, "."]), date_format)
    pattern = rf"(?i)^{''.join(_FORMAT_FIELDS.get(t, re.escape(t)) for t in tokens)}\z"
    fields = re.findall(r"\(\?<(\w+)>", pattern)
    if len(fields) > len(set(fields)) or not {"year", "month", "day"} <= set(fields):
        raise ValueError(
            f"{date_format!r} needs a year, a month and a day, and no field twice."
        )

    def render_template(template: str) -> Column:
        """Substitute captured fields into the template, using 0 for fields not in the format."""
        group_refs = defaultdict(lambda: "0", {name: f"${{{name}}}" for name in fields})
        return F.regexp_replace(text, pattern, template.format_map(group_refs))

    month = (
        _month_number(render_template("{month}"))
        if "MMM" in tokens
        else render_template("{month}")
    )
    day_and_time = render_template("-{day} {hour}:{minute}:{second}.{fraction}")
    year_first = F.concat(render_template("{year}-"), month, day_and_time)
    return F.when(text.rlike(pattern), year_first.try_cast("timestamp_ntz"))


def spreadsheet_timestamp(days: Column) -> Column:
    """Convert an Excel serial date (1900 date system) to a timestamp, rounded to the second.

    Dates outside the years 1 to 9999 become null.
    """
    seconds = F.floor(days * _SECONDS_PER_DAY + 0.5)
    min_seconds = (datetime.min - _SPREADSHEET_EPOCH).total_seconds()
    max_seconds = (
        datetime.max.replace(microsecond=0) - _SPREADSHEET_EPOCH
    ).total_seconds()
    timestamp = wall_clock(_SPREADSHEET_EPOCH) + seconds * F.expr("INTERVAL 1 SECOND")
    return F.when(seconds.between(min_seconds, max_seconds), timestamp)


def parse_as(text: Column, data_type: str, date_formats: Sequence[str] = ()) -> Column:
    """Parse text as a ``string``, ``bigint``, ``double`` or ``timestamp_ntz``."""
    if data_type == "timestamp_ntz":
        return parse_timestamp(text, date_formats)
    return {"string": parse_string, "bigint": parse_integer, "double": parse_decimal}[
        data_type
    ](text)


def inferred_type(text: Column) -> Column:
    """Return an aggregate that infers the narrowest type: ``bigint``, ``double`` or ``string``.

    Missing values are ignored. A column with no other values is inferred as ``string``.
    """
    type_rank = (
        F.when(is_missing(text), None)
        .when(parse_decimal(text).isNull(), 3)
        .when(text.contains(".") | parse_integer(text).isNull(), 2)
        .otherwise(1)
    )
    return F.element_at(
        F.lit(["bigint", "double", "string"]), F.coalesce(F.max(type_rank), F.lit(3))
    )
