"""Cast and validate invoice lines whose fields were ingested as strings."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.parsing import is_missing, parse_as, parse_timestamp
from tillroll.sources.tables import LINE_COLUMNS, LINE_TYPES


def build_cast_expressions(
    prefix: str = "", date_formats: Sequence[str] = ()
) -> dict[str, Column]:
    """Build expressions that cast each invoice line column from string to its declared type."""
    return {
        f"{prefix}{name}": parse_as(F.col(name), data_type.simpleString(), date_formats)
        for name, data_type in LINE_TYPES.items()
    }


def validate_lines(text_lines_df: DataFrame) -> DataFrame:
    """Deduplicate the lines, cast them to their declared types and flag malformed fields.

    ``bad_fields`` is a comma-separated list of the fields that were present but failed to parse.
    """
    typed_df = text_lines_df.distinct().withColumns(build_cast_expressions("typed_"))
    typed_cols = [F.col(f"typed_{name}").alias(name) for name in LINE_COLUMNS]
    return typed_df.select(
        "row_id", *typed_cols, _build_bad_fields_column(_build_malformed_checks())
    )


def rejected_lines(text_lines_df: DataFrame) -> DataFrame:
    """Return the raw values and ``bad_fields`` of each distinct line with a malformed field."""
    casts = build_cast_expressions("typed_")
    checks = _build_malformed_checks()
    rejected_df = text_lines_df.withColumns(casts).filter(
        reduce(operator.or_, checks.values())
    )
    # Recasting the few rejected lines after the shuffle keeps the scan's generated code small.
    raw_df = rejected_df.drop(*casts).distinct()
    return raw_df.withColumns(casts).select(
        "row_id", *LINE_COLUMNS, _build_bad_fields_column(checks)
    )


def parse_dates(text_lines_df: DataFrame) -> DataFrame:
    """Parse each line's invoice date to a timestamp, with a status of ok, missing or invalid."""
    raw_date = F.col("invoice_date")
    parsed_df = text_lines_df.select(
        "row_id",
        parse_timestamp(raw_date).alias("parsed_date"),
        is_missing(raw_date).alias("missing"),
    )
    status = F.when(F.col("missing"), "missing").when(
        F.col("parsed_date").isNull(), "invalid"
    )
    return parsed_df.distinct().select(
        "row_id", "parsed_date", status.otherwise("ok").alias("status")
    )


def _build_malformed_checks() -> dict[str, Column]:
    """Build a predicate per non-string field that is true if a present value failed to parse."""
    return {
        name: F.col(f"typed_{name}").isNull() & ~is_missing(F.col(name))
        for name, data_type in LINE_TYPES.items()
        if data_type != StringType()
    }


def _build_bad_fields_column(checks: dict[str, Column]) -> Column:
    names = [F.when(is_malformed, name) for name, is_malformed in checks.items()]
    return F.concat_ws(",", *names).alias("bad_fields")
