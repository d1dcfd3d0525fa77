"""Ingestion of text lines, CSV files and workbooks into typed invoice lines."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.partitioning import ensure_min_partitions
from tillroll.retail.profiling import import_profile
from tillroll.sources import text_lines
from tillroll.sources.csv_files import parse_csv_lines, infer_column_types
from tillroll.sources.csv_pieces import read_csv_chunks
from tillroll.sources.deliveries import DEFAULT_CANDIDATES, DeliveryFileSelector
from tillroll.sources.imports import Imported, append_import
from tillroll.sources.publish import publish_tables, write_table
from tillroll.sources.tables import read_table
from tillroll.sources.workbooks import DEFAULT_SHEET, import_workbooks
from tillroll.workspace import resolve_output_folder

# A month-first date-only format, plus common timestamp formats with fractional seconds.
EXTRA_DATE_FORMATS = (
    "M/d/yyyy",
    "yyyy-MM-dd HH:mm:ss.S",
    "yyyy-MM-ddTHH:mm:ss.S",
    "ddMMMyyyy:HH:mm:ss.S",
)

log = logging.getLogger(__name__)


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format invoice dates into timestamps, flagging missing and invalid values."""
    return text_lines.parse_dates(read_table(spark, data_dir, "text_lines"))


def validate_text_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the imported text lines to typed columns and list each line's malformed fields.

    Writes and returns ``typed_lines``. Also writes ``rejected_lines`` with the original text of
    every line that has a malformed field, so that it can be corrected at the source.
    """
    raw_lines = read_table(spark, data_dir, "text_lines")
    tables = {
        "typed_lines": lambda: text_lines.validate_lines(raw_lines),
        "rejected_lines": lambda: text_lines.rejected_lines(raw_lines),
    }
    return publish_tables(spark, output_dir, tables)["typed_lines"]


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV exports with mixed encodings and layouts into one table of typed lines."""
    return parse_csv_lines(_read_file_contents(spark, data_dir, "csv_files"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV export's column types from all its records, to reveal schema drift."""
    return infer_column_types(_read_file_contents(spark, data_dir, "csv_files"))


def read_workbook_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheet: str = DEFAULT_SHEET,
) -> DataFrame:
    """Read the named sheet of every workbook into one table of typed lines.

    Writes ``workbook_problems``, listing the workbooks that are unreadable or lack the sheet.
    """
    workbooks = import_workbooks(
        _read_file_contents(spark, data_dir, "workbook_files"), sheet
    )
    _report_problems(
        workbooks.problems,
        resolve_output_folder(spark, output_dir),
        "workbook_problems",
    )
    return workbooks.lines


def load_first_available_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[str] = DEFAULT_CANDIDATES,
    sheet: str = DEFAULT_SHEET,
) -> DataFrame:
    """Load each delivery from its first available candidate file, either CSV or workbook.

    Writes and returns ``loaded_lines``. Also writes ``delivery_problems``, listing the deliveries
    that produced no lines and why. Raises ``FileNotFoundError`` if no delivery contains any of the
    candidates.
    """
    deliveries = _load_deliveries(spark, data_dir, candidates, sheet)
    if not deliveries.has_source():
        raise FileNotFoundError(f"No delivery holds any of: {', '.join(candidates)}")
    folder = resolve_output_folder(spark, output_dir)
    loaded_lines = write_table(deliveries.lines(), folder, "loaded_lines")
    _report_problems(deliveries.problems(loaded_lines), folder, "delivery_problems")
    return loaded_lines


def delivery_problems(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[str] = DEFAULT_CANDIDATES,
    sheet: str = DEFAULT_SHEET,
) -> DataFrame:
    """List every delivery that produces no lines, with its selected file and the reason.

    The reasons are ``no_source``, ``unreadable``, ``no_sheet`` and ``no_records``.
    """
    deliveries = _load_deliveries(spark, data_dir, candidates, sheet)
    return deliveries.problems(deliveries.lines())


def import_and_profile_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports: str | None = None,
    date_formats: Sequence[str] = EXTRA_DATE_FORMATS,
) -> DataFrame:
    """Import CSV exports in arrival order, preserving unknown columns, and profile every column.

    Reads the files at the ``exports`` path if given, otherwise the ``csv_files`` table, and appends
    their lines to ``invoice_lines`` in the output folder. Writes and returns ``import_profile``,
    which covers all lines imported into that folder so far.
    """
    folder = resolve_output_folder(spark, output_dir)
    if exports:
        append_import(read_csv_chunks(spark, exports), folder, date_formats)
    else:
        append_import(
            _read_file_contents(spark, data_dir, "csv_files"), folder, date_formats
        )
    return write_table(
        import_profile(*Imported.read(spark, folder)), folder, "import_profile"
    )


def _load_deliveries(
    spark: SparkSession, data_dir: str, candidates: Sequence[str], sheet: str
) -> DeliveryFileSelector:
    tables = [
        read_table(spark, data_dir, name) for name in ("csv_files", "workbook_files")
    ]
    return DeliveryFileSelector(*tables, candidates, sheet)


def _read_file_contents(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, table).select("file_id", "file_bytes")
    )


def _report_problems(problems: DataFrame, folder: str, table: str) -> None:
    if count := write_table(problems, folder, table).count():
        log.warning("%d sources gave no lines; see %s/%s", count, folder, table)
