"""Split CSV files of any size into small chunks that tasks can parse independently.

Spark reads the files in parallel and groups consecutive lines into runs. A run that starts inside
a quoted field is merged with the previous one, so every chunk (``piece``) holds whole records.
Each chunk then gets its source file's header and is transcoded from that file's encoding to UTF-8.

Until then the bytes are decoded as Latin-1, which losslessly maps each byte to one character.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.csv_files import FIELD_PATTERN, UNQUOTED_PATTERN, QUOTED_PATTERN
from tillroll.workspace import pin

LINES_PER_RUN = 10_000

_LATIN_1 = "ISO-8859-1"
_FILE_START_PATTERN = r"\A(?:\xEF\xBB\xBF)?+"
_UNCLOSED_QUOTE_PATTERN = rf'{_FILE_START_PATTERN}(?:(?:{QUOTED_PATTERN}|(?!")){UNQUOTED_PATTERN}(?:,|\r?\n))*+"(?:[^"]++|"")*+\z'
_FIRST_RECORD_PATTERN = (
    rf"{_FILE_START_PATTERN}(?:\r?\n)*+({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)"
)
_RUN_KEYS = ["file_path", "run"]


def read_csv_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder as one row per chunk: ``file_path``, ``piece``, ``file_bytes``."""
    runs_df = pin(_read_line_runs(spark, path))
    chunks_df = (
        runs_df.join(broadcast_if_small(pin(_layout(runs_df))), _RUN_KEYS)
        .groupBy("file_path", "piece", "header", "file_is_utf8")
        .agg(_concatenation("run", "text").alias("text"))
    )
    text = F.concat("header", F.lit("\n"), "text")
    text = F.when(F.col("header") != "", text).otherwise(F.col("text"))
    as_utf8 = F.when(F.col("file_is_utf8"), F.encode(text, _LATIN_1)).otherwise(
        text.cast("binary")
    )
    return chunks_df.select("file_path", "piece", as_utf8.alias("file_bytes"))


def _read_line_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read runs of lines as ``text``, with ``is_utf8`` and a ``run`` key sorting in file order."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.concat(F.decode(F.col("value").cast("binary"), _LATIN_1), F.lit("\n")).alias(
            "text"
        ),
        F.is_valid_utf8("value").alias("is_utf8"),
    )
    line_bucket = F.expr(f"line div {LINES_PER_RUN}").alias("stretch")
    runs_df = lines_df.groupBy("file_path", "block", line_bucket).agg(
        _concatenation("line", "text").alias("text"),
        F.bool_and("is_utf8").alias("is_utf8"),
    )
    run_id = F.format_string("%019d%019d", "block", "stretch").alias("run")
    return runs_df.select("file_path", run_id, "text", "is_utf8")


def _layout(runs_df: DataFrame) -> DataFrame:
    """Map each run to its ``piece``, any ``header`` from an earlier chunk, and ``file_is_utf8``."""
    text = F.col("text")
    file_window = Window.partitionBy("file_path")
    run_metadata_df = runs_df.select(
        *_RUN_KEYS,
        "is_utf8",
        F.regexp_extract(text, _FIRST_RECORD_PATTERN, 1).alias("first_record"),
        text.rlike(_UNCLOSED_QUOTE_PATTERN).alias("opens"),
        F.concat(F.lit('"_'), text).rlike(_UNCLOSED_QUOTE_PATTERN).alias("stays_open"),
    )
    # Each run either resets the in-quotes state to a fixed value, preserves it or toggles it.
    reset_count = F.count_if(F.col("opens") == F.col("stays_open")).over(
        file_window.orderBy("run")
    )
    toggle_count = F.count_if("opens").over(
        Window.partitionBy("file_path", "era").orderBy("run")
    )
    preceding_runs = file_window.orderBy("run").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_chunks = file_window.orderBy("piece").rangeBetween(
        Window.unboundedPreceding, -1
    )
    header = F.min_by("first_record", F.when(F.col("first_record") != "", F.col("run")))
    return (
        run_metadata_df.withColumn("era", reset_count)
        .withColumn("ends_closed", toggle_count % 2 == 0)
        .withColumn("piece", F.count_if("ends_closed").over(preceding_runs))
        .withColumn("header", header.over(preceding_chunks))
        .select(
            *_RUN_KEYS,
            "piece",
            "header",
            F.bool_and("is_utf8").over(file_window).alias("file_is_utf8"),
        )
    )


def _concatenation(order_col: str, text: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text)))[text], ""
    )
