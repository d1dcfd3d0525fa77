"""Read a named sheet from a DataFrame of XLSX workbooks, with one file per row.

Spark has no built-in spreadsheet source, so executors extract the cells as strings. The values are
then cast with the same column expressions used for CSV fields.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillroll.functions.parsing import parse_decimal, spreadsheet_timestamp
from tillroll.sources.tables import EXPORT_HEADERS, LINE_COLUMNS
from tillroll.sources.text_lines import build_cast_expressions
from tillroll.sources.xlsx import CORRUPT_FILE_ERRORS, read_sheet_rows
from tillroll.workspace import pin

# The sheet that contains the invoice lines in the archive workbooks.
DEFAULT_SHEET = "Year 2010-2011"

UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"


class WorkbookImport(NamedTuple):
    """Typed ``lines`` from imported workbooks, and one row in ``problems`` per failed workbook."""

    lines: DataFrame
    problems: DataFrame


def is_workbook(path: str) -> bool:
    """Return whether the path has an ``.xlsx`` extension, ignoring case."""
    return path.lower().endswith(".xlsx")


def import_workbooks(
    files: DataFrame, sheet_name: str = DEFAULT_SHEET, date_formats: Sequence[str] = ()
) -> WorkbookImport:
    """Read the sheet from every workbook in the ``file_bytes`` column, parsing each file once.

    All other input columns are passed through to both results. The first non-empty row of a sheet
    is its header. Missing columns and malformed values become null.
    """
    passthrough_columns = [name for name in files.columns if name != "file_bytes"]
    raw_rows = pin(_extract_sheet_rows(files, sheet_name))
    cast_exprs = build_cast_expressions(date_formats=date_formats)
    cast_exprs["invoice_date"] = F.when(
        F.col("date_is_number"),
        spreadsheet_timestamp(parse_decimal(F.col("invoice_date"))),
    ).otherwise(cast_exprs["invoice_date"])
    lines = raw_rows.where(F.col("problem").isNull()).withColumns(cast_exprs)
    return WorkbookImport(
        lines=lines.select(*passthrough_columns, "record_no", *LINE_COLUMNS),
        problems=raw_rows.where(F.col("problem").isNotNull()).select(
            *passthrough_columns, "problem"
        ),
    )


def _extract_sheet_rows(files: DataFrame, sheet_name: str) -> DataFrame:
    """Extract each sheet row's line columns as strings, or one error row for a failed file."""
    parsed_schema = pa.schema(
        [
            ("problem", pa.string()),
            ("record_no", pa.int64()),
            ("date_is_number", pa.bool_()),
        ]
        + [(name, pa.string()) for name in LINE_COLUMNS]
    )

    def parse_workbook(content: bytes) -> list[dict]:
        try:
            rows = read_sheet_rows(content, sheet_name)
        except CORRUPT_FILE_ERRORS:
            return [{"problem": UNREADABLE}]
        if not rows:
            return [{"problem": NO_SHEET}] if rows is None else []
        # Iterate in reverse so that a duplicate header maps to its first occurrence.
        header_index = {
            (text or "").strip(): column
            for column, (text, _) in reversed(rows[0].items())
        }
        column_names = {
            header_index[header]: name
            for name, header in EXPORT_HEADERS.items()
            if header in header_index
        }
        date_column = header_index.get(EXPORT_HEADERS["invoice_date"])
        return [
            {
                column_names[column]: text
                for column, (text, _) in row.items()
                if column in column_names
            }
            | {
                "record_no": record_no,
                "date_is_number": date_column in row and row[date_column][1],
            }
            for record_no, row in enumerate(rows[1:], start=1)
        ]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("file_bytes")
            for index, content in enumerate(batch["file_bytes"]):
                parsed = pa.RecordBatch.from_pylist(
                    parse_workbook(content.as_py()), schema=parsed_schema
                )
                repeated = [
                    pa.repeat(column[index], parsed.num_rows)
                    for column in passthrough.columns
                ]
                yield pa.record_batch(
                    repeated + parsed.columns,
                    passthrough.column_names + parsed_schema.names,
                )

    output_schema = StructType(
        [*files.drop("file_bytes").schema, *from_arrow_schema(parsed_schema)]
    )
    return files.mapInArrow(parse_batches, output_schema)
