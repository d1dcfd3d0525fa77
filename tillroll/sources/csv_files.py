"""Parse CSV files with mixed encodings and schemas from a DataFrame with one file per row.

Spark's CSV source applies one encoding and header to all files. Here each file is decoded and
mapped to its own header by column expressions, without Python UDFs, in the task that reads it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import inferred_type, is_missing, parse_as
from tillroll.sources.tables import EXPORT_HEADERS, REVENUE_HEADER
from tillroll.sources.text_lines import build_cast_expressions

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
FIELD_PATTERN = rf"(?:{QUOTED_PATTERN})?+{UNQUOTED_PATTERN}"
# Skip an optional byte-order mark. The first alternative is a fast path for unquoted records.
_RECORD_PATTERN = (
    rf'(?:\A\uFEFF)?+([^"\r\n]*+|{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)'
)
_TRIM_PATTERN = r"(?U)^\s+|\s+\z"


def parse_csv_lines(
    files_df: DataFrame, date_formats: Sequence[str] = (), with_extras: bool = False
) -> DataFrame:
    """Parse each CSV record in the ``file_bytes`` column into a typed invoice line.

    Other input columns are passed through, followed by ``record_no`` and ``encoding``. A file is
    decoded as UTF-8 if entirely valid, otherwise as Latin-1. Columns are matched by header name,
    using the first of any duplicates; missing columns and malformed values become null.
    ``with_extras`` adds a map of values from unrecognized columns. Supports streaming input.
    """
    passthrough_cols = files_df.drop("file_bytes").columns
    header_exprs = [_extra_positions().alias("unknown")] if with_extras else []
    lines_df = _extract_named_fields(files_df, EXPORT_HEADERS, *header_exprs).select(
        *passthrough_cols,
        F.col("index").cast("bigint").alias("record_no"),
        "encoding",
        *EXPORT_HEADERS,
        *([_extra_values(F.col("unknown")).alias("extras")] if with_extras else []),
    )
    return lines_df.withColumns(build_cast_expressions(date_formats=date_formats))


def parse_csv_table(files_df: DataFrame) -> DataFrame:
    """Parse arbitrary CSV files into one column per header name, inferring the column types."""
    cells_df = _cells(files_df).filter(
        F.array_position("header", F.col("name")) == F.col("column_no")
    )
    column_types = (
        cells_df.groupBy("name")
        .agg(F.min("column_no"), inferred_type(F.col("value")))
        .collect()
    )
    column_types.sort(key=lambda row: (row[1], row[0]))
    headers = {f"field_{index}": row[0] for index, row in enumerate(column_types)}
    typed_cols = [
        parse_as(F.col(name), row[2]) for name, row in zip(headers, column_types)
    ]
    return (
        _extract_named_fields(files_df, headers)
        .select(*typed_cols)
        .toDF(*headers.values())
    )


def extract_header_names(files_df: DataFrame) -> DataFrame:
    """Return each file's metadata columns once per distinct ``column_name`` in its header."""
    column_name = F.explode_outer(F.array_distinct("header")).alias("column_name")
    names_df = _split_into_records(files_df).select(
        *files_df.drop("file_bytes").columns, column_name
    )
    return names_df.filter(F.col("column_name") != "")


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column, and count present and missing values."""
    value_count = F.count_if(~is_missing(F.col("value")))
    return (
        _cells(files_df)
        .groupBy("file_id", "column_no", F.col("name").alias("column_name"))
        .agg(
            inferred_type(F.col("value")).alias("inferred_type"),
            value_count.alias("value_count"),
            (F.count_if(F.col("index") > 0) - value_count).alias("missing_count"),
        )
    )


def _cells(files_df: DataFrame) -> DataFrame:
    """Explode to one row per cell: ``column_no``, ``name`` and ``value`` (null for headers)."""
    return (
        _explode_records(files_df, F.col("header"))
        .select("*", F.posexplode_outer("header").alias("column", "name"))
        .filter(F.col("column").isNotNull())
        .withColumn("column_no", F.col("column") + 1)
        .withColumn("value", F.when(F.col("index") > 0, F.get("fields", "column")))
    )


def _extract_named_fields(
    files_df: DataFrame, headers: Mapping[str, str], *header_exprs: Column
) -> DataFrame:
    """Extract string columns from data records. ``headers`` maps column names to CSV headers."""
    positions = [F.array_position("header", header) - 1 for header in headers.values()]
    records_df = _explode_records(
        files_df,
        F.array(*positions).cast("array<int>").alias("positions"),
        *header_exprs,
    )
    field_exprs = {
        name: F.get("fields", F.col("positions")[i]) for i, name in enumerate(headers)
    }
    return records_df.filter(F.col("index") > 0).withColumns(field_exprs)


def _extra_positions() -> Column:
    extra_headers = F.array_except(
        "header", F.lit(["", REVENUE_HEADER, *EXPORT_HEADERS.values()])
    )
    positions = F.transform(
        extra_headers, lambda name: F.array_position("header", name).cast("int") - 1
    )
    return F.map_from_arrays(extra_headers, positions)


def _extra_values(positions: Column) -> Column:
    values = F.transform_values(
        positions, lambda _, position: F.get("fields", position)
    )
    return F.map_filter(values, lambda _, value: ~is_missing(value))


def _explode_records(files_df: DataFrame, *header_exprs: Column) -> DataFrame:
    """Explode to one row per record, with ``index`` (0 for headers), ``fields`` and file metadata.

    ``header_exprs`` are evaluated against ``header`` once per file and repeated on every record.
    """
    split_df = _split_into_records(files_df)
    passthrough_cols = split_df.drop("header", "records").columns
    record = F.posexplode_outer("records").alias("index", "record")
    records_df = (
        split_df.select(*passthrough_cols, *header_exprs, "records")
        .select("*", record)
        .drop("records")
    )
    return records_df.withColumn("fields", _fields(F.col("record")))


def _split_into_records(files_df: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``encoding``, non-empty ``records`` and a trimmed ``header``."""
    as_utf8 = F.col("file_bytes").cast("string")
    encoding = F.when(F.is_valid_utf8(as_utf8), "utf-8").otherwise("latin-1")
    text = F.when(F.col("encoding") == "utf-8", as_utf8)
    text = text.otherwise(F.decode("file_bytes", "ISO-8859-1"))
    raw_header = _fields(F.get("records", 0))
    header = F.transform(
        raw_header, lambda name: F.regexp_replace(name, _TRIM_PATTERN, "")
    )
    return (
        files_df.withColumn("encoding", encoding)
        .withColumn(
            "records",
            F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1), ""),
        )
        .withColumn("header", header)
        .drop("file_bytes")
    )


def _fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_replace(field, r'^"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
