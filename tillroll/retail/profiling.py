"""Data profiling for uncleaned line items: dataset size, column statistics and missing values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType

from tillroll.functions import line_rules
from tillroll.functions.dates import epoch_seconds
from tillroll.functions.parsing import inferred_type, parse_decimal
from tillroll.operators.frequencies import (
    STATISTICS,
    describe,
    build_frequency_table,
    build_frequency_table_from_long,
)
from tillroll.operators.ordering import top_k
from tillroll.operators.results import aggregate_rows, union_by_name
from tillroll.retail.lines import with_revenue
from tillroll.sources.tables import EXPORT_HEADERS, REVENUE_HEADER
from tillroll.workspace import pin


def overview(lines: DataFrame) -> DataFrame:
    """Return one row with counts of line items, columns and distinct customers, products and countries."""
    input_df = _select_profiled_columns(lines)
    return input_df.agg(
        F.count("*").alias("line_count"),
        F.lit(len(input_df.columns)).alias("column_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("stock_code").alias("product_count"),
        F.count_distinct("country").alias("country_count"),
    )


def first_lines(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first line items in ingestion order. Only ``row_id`` is scanned in full."""
    row_ids = [
        row.row_id for row in lines.select("row_id").orderBy("row_id").take(limit)
    ]
    return (
        with_revenue(lines.filter(F.col("row_id").isin(row_ids)))
        .orderBy("row_id")
        .limit(limit)
    )


def column_profile(lines: DataFrame) -> DataFrame:
    """Return each column's type and non-null count, plus statistics for numeric and timestamp columns.

    Timestamp statistics are in epoch seconds, with a null standard deviation.
    """
    input_df = _select_profiled_columns(lines)
    numeric_columns = {
        f.name: F.col(f.name)
        for f in input_df.schema
        if isinstance(f.dataType, NumericType)
    }
    timestamp_columns = {
        field.name: epoch_seconds(F.col(field.name))
        for field in input_df.schema
        if isinstance(field.dataType, TimestampNTZType)
    }
    profile_exprs = [
        {
            "column_name": F.lit(field.name),
            "data_type": F.lit(field.dataType.simpleString()),
            "is_numeric": F.lit(field.name in numeric_columns),
            "non_null_count": F.count(field.name),
        }
        for field in input_df.schema
    ]
    stats_df = (
        describe(
            build_frequency_table(input_df, numeric_columns | timestamp_columns),
            [*numeric_columns, *timestamp_columns],
        )
        .withColumn(
            "std_dev", F.when(F.col("measure").isin(*numeric_columns), F.col("std_dev"))
        )
        .select(F.col("measure").alias("column_name"), *STATISTICS)
    )
    return aggregate_rows(input_df, profile_exprs).join(
        F.broadcast(stats_df), "column_name", "left"
    )


def import_profile(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the ``column_profile`` of imported line items and their ``extras``, keyed by header name.

    Each extra column is inferred as the narrowest type that fits its values across all files.
    """
    header_by_column = EXPORT_HEADERS | {"revenue": REVENUE_HEADER}
    base_profile = column_profile(lines.drop("extras")).replace(
        header_by_column, subset="column_name"
    )
    extra_values = lines.select(F.explode("extras").alias("column_name", "text"))
    extras_profile = pin(
        extra_values.groupBy("column_name").agg(
            inferred_type(F.col("text")).alias("data_type"),
            F.count("*").alias("non_null_count"),
        )
    )
    numeric_columns = [
        row.column_name
        for row in extras_profile.filter("data_type != 'string'").collect()
    ]
    if numeric_columns:
        numeric_values = extra_values.filter(F.col("column_name").isin(numeric_columns))
        numeric_values = numeric_values.select(
            "column_name", parse_decimal(F.col("text"))
        ).toDF("measure", "value")
        stats_df = describe(
            build_frequency_table_from_long(numeric_values), numeric_columns
        )
        extras_profile = extras_profile.join(
            stats_df, F.col("column_name") == F.col("measure"), "left"
        )

    file_counts = headers.groupBy("column_name").agg(
        F.sum("file_count").alias("file_count")
    )
    profile = union_by_name(base_profile, extras_profile).join(
        file_counts, "column_name", "full"
    )
    return profile.fillna(
        {"data_type": "string", "file_count": 0, "non_null_count": 0}
    ).select(
        "column_name",
        "data_type",
        "file_count",
        "non_null_count",
        (lines.count() - F.col("non_null_count")).alias("missing_count"),
        *STATISTICS,
    )


def missing_values(lines: DataFrame) -> DataFrame:
    """Count nulls per column before and after cleaning in one pass, ranked by the count before.

    Cleaning fills in missing descriptions and drops line items without a customer.
    """
    input_df = _select_profiled_columns(lines)
    has_customer = line_rules.has_customer()

    def build_null_metrics(name: str) -> dict[str, Column]:
        nulls_before = F.count_if(F.col(name).isNull())
        nulls_after = F.count_if(
            F.col(name).isNull() & has_customer & F.lit(name != "description")
        )
        return {
            "column_name": F.lit(name),
            "missing_before": nulls_before,
            "percent_before": F.try_divide(100.0 * nulls_before, F.count("*")),
            "missing_after": nulls_after,
            "percent_after": F.try_divide(
                100.0 * nulls_after, F.count_if(has_customer)
            ),
        }

    report = aggregate_rows(
        input_df, [build_null_metrics(name) for name in input_df.columns]
    )
    ranked_df = top_k(
        report, [F.desc("missing_before"), "column_name"], len(input_df.columns)
    )
    return ranked_df.select("column_name", "place", *report.columns[1:])


def _select_profiled_columns(lines: DataFrame) -> DataFrame:
    return with_revenue(lines).drop("row_id")
