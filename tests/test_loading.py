"""Tests for source selection and loading from file tables and files on disk."""

from pathlib import Path

import pytest

from tests import brute_force
from tests.support import assert_same_rows, read_input_rows, settings
from tests.workbooks import row, workbook
from tillroll.cli import main
from tillroll.plans.ingestion import (
    delivery_problems,
    load_first_available_source,
    validate_text_lines,
)
from tillroll.sources.csv_pieces import read_csv_chunks
from tillroll.sources.deliveries import DEFAULT_CANDIDATES
from tillroll.sources.exports import (
    find_first_existing_path,
    read_csv,
    read_delivery_folders,
    read_export,
)
from tillroll.sources.tables import LINE_COLUMNS
from tillroll.sources.workbooks import DEFAULT_SHEET


def csv(invoice):
    return f"Invoice,Quantity,Price\n{invoice},2,1.5\n".encode()


def xlsx(invoice, sheet=DEFAULT_SHEET):
    return workbook({sheet: [row("Invoice", "Quantity"), row(invoice, 2)]})


def save(folder, name, content):
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return str(path)


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    # Synthetic test files; one workbook is deliberately truncated.
    files = {
        "a/data/lines.csv": csv("first"),
        "a/lines.csv": csv("second"),
        "b/archive.xlsx": xlsx("third"),
        "b/archive.csv": csv("fourth"),
        "c +é/lines.csv": b"",
        "c +é/archive.csv": csv("behind an empty file"),
        "d/archive.xlsx": xlsx("cut off")[:100],
        "e/archive.xlsx": xlsx("elsewhere", sheet="Notes"),
        "f/Lines.csv": csv("stray"),
    }
    source_dir = tmp_path_factory.mktemp("deliveries")
    data_dir = tmp_path_factory.mktemp("data")
    for name, content in files.items():
        save(source_dir, name, content)
    main(["import-deliveries", str(source_dir), "--data", str(data_dir)])
    return str(data_dir)


@pytest.mark.usefixtures("as_if_large")
def test_falls_back_to_next_candidate_only_when_file_is_missing(
    spark, deliveries, tmp_path
):
    loaded_df = load_first_available_source(spark, deliveries, str(tmp_path))
    assert_same_rows(
        loaded_df.select("file_path", "record_no", "invoice", "revenue"),
        [("data/lines.csv", 1, "first", 3.0), ("archive.xlsx", 1, "third", None)],
    )
    expected_problems = [
        ("lines.csv", "no_records"),
        ("archive.xlsx", "unreadable"),
        ("archive.xlsx", "no_sheet"),
        (None, "no_source"),
    ]
    stored_df = spark.read.parquet(f"{tmp_path}/delivery_problems")
    for problems_df in (stored_df, delivery_problems(spark, deliveries)):
        assert problems_df.columns == ["delivery_id", "file_path", "reason"]
        assert_same_rows(problems_df.drop("delivery_id"), expected_problems)


def test_generated_deliveries_match_reference_loader(spark, sample_data):
    files = read_input_rows(sample_data, "csv_files") + read_input_rows(
        sample_data, "workbook_files"
    )
    source_by_delivery = {}
    for path in DEFAULT_CANDIDATES:
        for file in files:
            if file["file_path"] == path:
                source_by_delivery.setdefault(
                    file["delivery_id"], (path, file["file_bytes"])
                )
    expected = []
    for delivery_id, (path, content) in source_by_delivery.items():
        if path.endswith(".csv"):
            lines = brute_force.parse_csv_lines(content)
        else:
            lines = brute_force.parse_workbook_lines(content, DEFAULT_SHEET)
        for line in lines:
            quantity, price = line["quantity"], line["price"]
            revenue = None if None in (quantity, price) else quantity * price
            fields = [line[name] for name in LINE_COLUMNS]
            expected.append((delivery_id, line["record_no"], path, *fields, revenue))
    assert_same_rows(load_first_available_source(spark, sample_data), expected)


def test_reload_with_different_candidates_overwrites_output(
    spark, deliveries, tmp_path
):
    load_first_available_source(spark, deliveries, str(tmp_path))
    candidates = ["Lines.csv", "lines.csv", "data/lines.csv"]
    load_first_available_source(spark, deliveries, str(tmp_path), candidates)
    stored_df = spark.read.parquet(f"{tmp_path}/loaded_lines")
    assert_same_rows(stored_df.select("invoice"), [("second",), ("stray",)])


def test_raises_file_not_found_when_no_source_exists(spark, deliveries):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        load_first_available_source(spark, deliveries, candidates=["nowhere.csv"])
    problems_df = delivery_problems(spark, deliveries, candidates=["nowhere.csv"])
    assert_same_rows(problems_df.drop("delivery_id"), [(None, "no_source")] * 6)


def test_rejected_lines_preserve_raw_values(spark, awkward_data, tmp_path):
    validate_text_lines(spark, awkward_data, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_lines")
    assert_same_rows(
        rejected_df.select("row_id", "quantity", "bad_fields"),
        [
            (3, "3 pcs", "quantity,invoice_date,price"),
            (4, "9" * 20, "quantity,shipping_cost"),
        ],
    )


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "latin-1"])
def test_read_csv_detects_encoding_and_infers_schema(spark, tmp_path, encoding):
    content = ' Gift Note ,Quantity\n"café, ""x""",3\n'.encode(encoding)
    df = read_csv(spark, save(tmp_path, "export.csv", content))
    assert df.columns == ["Gift Note", "Quantity"]
    assert_same_rows(df, [('café, "x"', 3)])


def test_read_export_preserves_row_order(spark, sample_data, tmp_path):
    content = max(
        (file["file_bytes"] for file in read_input_rows(sample_data, "csv_files")),
        key=len,
    )
    lines_df = read_export(spark, save(tmp_path, "export.csv", content)).orderBy(
        "row_id"
    )
    expected = [
        tuple(line.values())[2:] for line in brute_force.parse_csv_lines(content)
    ]
    assert [tuple(line)[1:] for line in lines_df.collect()] == expected


def test_multiline_export_is_split_and_preserves_row_order(spark, tmp_path):
    content = "\n".join(
        ["Quantity,Description", *[f'{n},"a\nb"' for n in range(5000)]]
    ).encode()
    path = save(tmp_path, "export.csv", content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert read_csv_chunks(spark, path).count() > 10
        lines_df = (
            read_export(spark, path).orderBy("row_id").select("quantity", "description")
        )
    assert lines_df.collect() == [(n, "a\nb") for n in range(5000)]


def test_read_delivery_folders_requires_absolute_path(spark):
    with pytest.raises(ValueError, match="absolute"):
        read_delivery_folders(spark, "./deliveries", "*.csv")


def test_reads_first_existing_export(spark, tmp_path):
    missing_paths = [f"{tmp_path}/missing.csv", f"{tmp_path}/missing.xlsx"]
    existing_paths = [
        save(tmp_path, "book.xlsx", xlsx("book")),
        save(tmp_path, "text.csv", csv("text")),
    ]
    workbook_path = find_first_existing_path(spark, missing_paths + existing_paths)
    assert read_export(spark, workbook_path).first().invoice == "book"
    with pytest.raises(ValueError, match="no_sheet"):
        read_export(spark, workbook_path, sheet="Other")
    with pytest.raises(FileNotFoundError, match="missing.csv"):
        find_first_existing_path(spark, missing_paths)
