"""Test reading a named sheet from multiple Excel workbooks."""

from datetime import datetime, timedelta

from tests import brute_force
from tests.support import assert_same_rows, read_input_rows, write_input
from tests.workbooks import row, workbook
from tillroll.plans.ingestion import read_workbook_sheets
from tillroll.sources.tables import EXPORT_HEADERS, LINE_COLUMNS
from tillroll.sources.workbooks import DEFAULT_SHEET


def read(spark, base_dir, contents):
    files = [
        {"file_id": index, "file_bytes": content}
        for index, content in enumerate(contents)
    ]
    data_dir = write_input(base_dir, "workbook_files", files)
    return read_workbook_sheets(spark, data_dir, f"{base_dir}/out")


def test_round_trip_preserves_invoice_lines(spark, tmp_path, tiny_data):
    def to_cell_value(value):
        is_datetime = isinstance(value, datetime)
        return (
            (value - datetime(1899, 12, 30)) / timedelta(days=1)
            if is_datetime
            else value
        )

    def normalize_null(value):
        return None if str(value).strip(" ") in ("", "nan", "N/A") else value

    source_rows = read_input_rows(tiny_data, "invoice_lines")
    lines = [[line[name] for name in LINE_COLUMNS] for line in source_rows]
    rows = [
        row(*EXPORT_HEADERS.values()),
        *[row(*map(to_cell_value, line)) for line in lines],
    ]
    expected = [
        (0, record_no, *map(normalize_null, line))
        for record_no, line in enumerate(lines, start=1)
    ]
    content = workbook({DEFAULT_SHEET: rows})
    assert_same_rows(read(spark, tmp_path, [content]), expected, tolerance=0)


def test_parses_all_cell_types(spark, tmp_path):
    shared_strings = ["<r><t>New </t></r><r><t>Zealand</t></r><rPh><t>hint</t></rPh>"]
    rows = [
        '<row><c r="A1" s="1"/></row>',
        row(" Invoice ", "Country", "Quantity", "InvoiceDate", "Price", "Invoice"),
        row(4.1e16, None, 5.5, "3/7/2011 9:05", 1e-05, "second"),
        "<row/>",
        row(12.0, "NA", " 7 ", "40179", "free"),
        '<row><c t="str"><f>A1</f><v>C9</v></c><c t="s"><v>0</v></c>'
        "<c><f>1+2</f><v>3</v></c></row>",
        '<row><c r="C9" t="b"><v>1</v></c><c r="E9" t="e"><v>#N/A</v></c></row>',
        '<row><c r="AA9"><v>1</v></c></row>',
    ]
    content = workbook(
        {"Notes": [row("Invoice"), row("other")], DEFAULT_SHEET: rows}, shared_strings
    )
    lines = read(spark, tmp_path, [content])
    assert_same_rows(
        lines.select(
            "record_no", "invoice", "country", "quantity", "invoice_date", "price"
        ),
        [
            (1, "41000000000000000", None, None, datetime(2011, 3, 7, 9, 5), 0.00001),
            (2, "12", None, 7, None, None),
            (3, "C9", "New Zealand", 3, None, None),
            (4, None, None, None, None, None),
            (5, None, None, None, None, None),
        ],
    )


def test_invalid_workbooks_are_reported_and_skipped(spark, tmp_path):
    rows = [row("Invoice"), row("A1")]
    valid_workbook = workbook({DEFAULT_SHEET: rows})
    # All files except the first and last are deliberately corrupt or have the wrong sheet name.
    contents = [
        valid_workbook,
        valid_workbook[:200],
        b"",
        workbook({DEFAULT_SHEET: [*rows, "<row>"]}),
    ]
    contents += [workbook({DEFAULT_SHEET.lower(): rows}), workbook({DEFAULT_SHEET: []})]
    assert_same_rows(
        read(spark, tmp_path, contents).select("file_id", "invoice"), [(0, "A1")]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/workbook_problems"),
        [(1, "unreadable"), (2, "unreadable"), (3, "unreadable"), (4, "no_sheet")],
    )


def test_generated_workbooks_match_sequential_reader(spark, sample_data):
    expected = [
        (file["file_id"], *line.values())
        for file in read_input_rows(sample_data, "workbook_files")
        for line in brute_force.parse_workbook_lines(file["file_bytes"], DEFAULT_SHEET)
    ]
    assert_same_rows(read_workbook_sheets(spark, sample_data), expected)


def test_every_generated_workbook_is_ingested_or_reported(spark, sample_data, tmp_path):
    lines = read_workbook_sheets(spark, sample_data, str(tmp_path)).toPandas()
    problems = spark.read.parquet(f"{tmp_path}/workbook_problems").toPandas()
    expected_file_ids = sorted(
        file["file_id"] for file in read_input_rows(sample_data, "workbook_files")
    )
    assert sorted([*lines.file_id.unique(), *problems.file_id]) == expected_file_ids
    assert set(lines.invoice_date.dropna().dt.year) == {2010, 2011}
    assert (
        lines.groupby("file_id").record_no.max() == lines.groupby("file_id").size()
    ).all()
