"""Read raw export files to populate the input tables of a data folder."""

import re
import time
from collections.abc import Sequence
from fnmatch import fnmatchcase
from posixpath import basename
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.csv_files import parse_csv_lines, parse_csv_table
from tillroll.sources.csv_pieces import read_csv_chunks
from tillroll.sources.imports import assign_row_ids
from tillroll.sources.tables import LINE_COLUMNS, path_exists
from tillroll.sources.workbooks import DEFAULT_SHEET, import_workbooks, is_workbook

_RECURSIVE_INPUT_KEY = "mapreduce.input.fileinputformat.input.dir.recursive"


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder with header rows, trimming headers and inferring the schema.

    Each file is decoded as UTF-8 if entirely valid, otherwise as Latin-1.
    """
    return parse_csv_table(read_csv_chunks(spark, path).select("file_bytes"))


def read_export(
    spark: SparkSession,
    path: str,
    sheet: str = DEFAULT_SHEET,
    arrival: int | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Read a workbook, a CSV file or a folder of CSV files as invoice lines.

    ``row_id`` starts at ``arrival`` and increments in file order. ``arrival`` defaults to the
    current time in nanoseconds, so the lines sort after those of all earlier imports.
    """
    if is_workbook(path):
        file_df = (
            spark.read.format("binaryFile")
            .load(path)
            .withColumnRenamed("content", "file_bytes")
        )
        workbook = import_workbooks(
            file_df.select("path", "file_bytes"), sheet, date_formats
        )
        if failure := workbook.problems.first():
            raise ValueError(
                f"Cannot read sheet {sheet!r} of {path}: {failure.problem}"
            )
        lines_df, file_keys = workbook.lines, ["path"]
    else:
        lines_df = parse_csv_lines(read_csv_chunks(spark, path), date_formats)
        file_keys = ["file_path", "piece"]
    first_id = time.time_ns() if arrival is None else arrival
    return assign_row_ids(lines_df, file_keys, first_id).select("row_id", *LINE_COLUMNS)


def find_first_existing_path(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return the first path that exists as a file or folder."""
    for path in paths:
        if path_exists(spark, path):
            return path
    raise FileNotFoundError(f"None of these files exists: {', '.join(paths)}")


def read_delivery_folders(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Read files under ``root`` whose names match ``pattern``, using the ``csv_files`` schema.

    ``root`` is an absolute path with one folder per delivery. File and delivery IDs are hashed
    from names, so they remain stable as more files arrive.
    """
    if not urlparse(root).path.startswith("/"):
        raise ValueError(
            f"The folder of deliveries must be an absolute path, not {root!r}."
        )
    # Use the RDD API: DataFrame scans skip zero-byte files, so empty exports would appear missing.
    hadoop_conf = spark._jsc.hadoopConfiguration()
    previous_value = hadoop_conf.get(_RECURSIVE_INPUT_KEY, "false")
    hadoop_conf.set(_RECURSIVE_INPUT_KEY, "true")
    try:
        files_rdd = spark.sparkContext.binaryFiles(root)
    finally:
        hadoop_conf.set(_RECURSIVE_INPUT_KEY, previous_value)
    matching_rdd = files_rdd.filter(
        lambda file: fnmatchcase(basename(file[0]), pattern)
    )
    files_df = spark.createDataFrame(matching_rdd, "path string, file_bytes binary")

    path_regex = re.escape(urlparse(root).path.rstrip("/")) + "/([^/]+)/(.+)"
    delivery, file_path = (
        F.regexp_extract("path", path_regex, group) for group in (1, 2)
    )
    return files_df.filter(F.col("path").rlike(path_regex)).select(
        F.xxhash64(delivery, file_path).alias("file_id"),
        F.xxhash64(delivery).alias("delivery_id"),
        file_path.alias("file_path"),
        "file_bytes",
    )
