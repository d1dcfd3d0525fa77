"""Store imported invoice lines, preserving ingestion order and unrecognized columns.

Lines are written to the folder's ``invoice_lines`` table, so any query can run on that folder.
Unrecognized columns go in the ``extras`` map because their names and casing are arbitrary.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.ordering import GlobalWindow
from tillroll.sources.csv_files import parse_csv_lines, extract_header_names
from tillroll.sources.tables import LINE_COLUMNS, path_exists
from tillroll.workspace import pin

_LINES_PATH = "invoice_lines.parquet"
_HEADERS_PATH = "imported_headers.parquet"


class Imported(NamedTuple):
    """All imported ``lines``, and ``headers`` with a ``file_count`` per import and column name."""

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Imported":
        """Read the tables that ``append_import`` wrote to ``folder``."""
        return cls(
            *[
                spark.read.parquet(f"{folder}/{name}")
                for name in (_LINES_PATH, _HEADERS_PATH)
            ]
        )


def append_import(
    files_df: DataFrame, folder: str, date_formats: Sequence[str] = ()
) -> None:
    """Parse the CSV files in ``file_bytes`` and append their records to the lines in ``folder``.

    The other columns define ingestion order: the first identifies the file, and any others
    identify its chunks. Concurrent imports are not supported.
    """
    spark = files_df.sparkSession
    file_keys = files_df.drop("file_bytes").columns
    last_id = None
    if path_exists(spark, f"{folder}/{_LINES_PATH}"):
        existing_df = spark.read.schema("row_id bigint").parquet(
            f"{folder}/{_LINES_PATH}"
        )
        last_id = existing_df.agg(F.max("row_id")).first()[0]
    lines_df = parse_csv_lines(files_df, date_formats, with_extras=True)
    lines_df = assign_row_ids(lines_df, file_keys, (last_id or 0) + 1)
    lines_df.select("row_id", *LINE_COLUMNS, "extras").write.parquet(
        f"{folder}/{_LINES_PATH}", "append"
    )
    grouped_headers = extract_header_names(files_df).groupBy("column_name")
    headers_df = grouped_headers.agg(F.count_distinct(file_keys[0]).alias("file_count"))
    headers_df.write.parquet(f"{folder}/{_HEADERS_PATH}", "append")


def assign_row_ids(
    lines_df: DataFrame, file_keys: Sequence[str], first_id: int
) -> DataFrame:
    """Add a sequential ``row_id`` from ``first_id``, ordered by ``file_keys`` and ``record_no``.

    Only the per-file record counts are sorted, which avoids a global sort of the lines.
    """
    lines_df = pin(lines_df)
    window = GlobalWindow(
        lines_df.groupBy(*file_keys).count(), file_keys, carry=["count"]
    )
    offset = (window.running_sum("count") - F.col("count")).alias("_before")
    joined_df = lines_df.join(
        broadcast_if_small(pin(window.rows.select(*file_keys, offset))), list(file_keys)
    )
    row_id = F.col("_before") + F.col("record_no") + (first_id - 1)
    return joined_df.withColumn("row_id", row_id).drop("_before")
