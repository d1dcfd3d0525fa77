"""Tests for parsing CSV files stored as binary rows, using Python's CSV reader as the reference."""

import csv
import io
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_same_rows, read_input_rows, settings, write_input
from tillroll.plans.ingestion import (
    import_and_profile_job,
    infer_csv_schema,
    read_csv_files,
)
from tillroll.sources import csv_pieces
from tillroll.sources.exports import read_export
from tillroll.sources.tables import EXPORT_HEADERS, LINE_TYPES

# Synthetic, deliberately irregular files that cover CSV edge cases.
IRREGULAR_FILES = [
    b"",
    b"\n\r\n",
    b"\xef\xbb\xbf",
    b"Invoice,Price",
    b'\xef\xbb\xbf\r\n"Invoice",Description\r\n\r\nA1,caf\xc3\xa9\r\n',
    b"Invoice,Description\nA1,caf\xc3\xa9\nA2,caf\xe9",
    b"Description,Country\n\xed\xa0\x80,\x85\n",
    b'Description,Quantity\n"a, ""b""\r\n\r\nc\\",3\n"""",""\n""\n   \n,\n6" dish,"4"\n',
    b" Price\t,price,Price,Gift Note,\xc2\xa0Country\n1.5,2,3,x,UK,surplus\n7\nNA,,N/A\n",
    b"Quantity,CustomerID,Price,Discount\n9223372036854775807,9223372036854775808,17.0,1e3\n",
]


def random_file(seed):
    """Generate a valid CSV file whose fields randomly mix quotes, delimiters and special tokens."""
    rng, buffer = random.Random(seed), io.StringIO()
    tokens = ['"', '""', ",", "\n", "\r\n", "\\", " ", "é", "1", ".", "NA"]
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(
        rng.sample(["Invoice", "Description", "Quantity", "Price", "Other"], 4)
    )
    for _ in range(30):
        lengths = rng.choices(range(5), k=rng.randrange(7))
        writer.writerow(["".join(rng.choices(tokens, k=length)) for length in lengths])
    return buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]))


def write_csv_files(folder, contents):
    files = [
        {"file_id": index, "file_bytes": content}
        for index, content in enumerate(contents)
    ]
    return write_input(folder, "csv_files", files)


@pytest.fixture(params=["generated", "irregular"])
def files(request, tmp_path, sample_data):
    if request.param == "generated":
        return sample_data
    return write_csv_files(tmp_path, [*IRREGULAR_FILES, *map(random_file, range(100))])


def infer_narrowest_type(values):
    if not values or any(
        brute_force.parse_field(value, "double") is None for value in values
    ):
        return "string"
    if any(
        "." in value or brute_force.parse_field(value, "bigint") is None
        for value in values
    ):
        return "double"
    return "bigint"


def test_parsed_lines_match_reference_reader(spark, files):
    expected = [
        (file["file_id"], *line.values())
        for file in read_input_rows(files, "csv_files")
        for line in brute_force.parse_csv_lines(file["file_bytes"])
    ]
    assert_same_rows(read_csv_files(spark, files), expected)


def test_inferred_schema_matches_reference_reader(spark, files):
    expected = []
    for file in read_input_rows(files, "csv_files"):
        _, records = brute_force.read_csv_records(file["file_bytes"])
        for index, name in enumerate(records[0] if records else []):
            fields = [record[index] for record in records[1:] if index < len(record)]
            values = [
                field for field in fields if brute_force.parse_field(field, "string")
            ]
            dtype = infer_narrowest_type(values)
            null_count = len(records) - 1 - len(values)
            expected.append(
                (
                    file["file_id"],
                    index + 1,
                    name.strip(),
                    dtype,
                    len(values),
                    null_count,
                )
            )
    assert_same_rows(infer_csv_schema(spark, files), expected)


def test_import_profile_matches_reference_reader(spark, files):
    dtypes = {
        title: LINE_TYPES[name].simpleString() for name, title in EXPORT_HEADERS.items()
    }
    raw_values, file_counts, lines = defaultdict(list), Counter(), []
    for file in read_input_rows(files, "csv_files"):
        header, *records = brute_force.read_csv_records(file["file_bytes"])[1] or [[]]
        header = [name.strip() for name in header]
        lines += brute_force.parse_csv_lines(file["file_bytes"])
        for name in set(header) - {""}:
            file_counts[name] += 1
            raw_values[name] += [
                r[header.index(name)] for r in records if header.index(name) < len(r)
            ]

    def profile_column(name, dtype, values):
        base_fields = (
            name,
            dtype,
            file_counts[name],
            len(values),
            len(lines) - len(values),
        )
        if dtype == "string" or not values:
            return *base_fields, *[None] * 7
        is_timestamp = dtype == "timestamp_ntz"
        x = np.array(
            [v.replace(tzinfo=UTC).timestamp() if is_timestamp else v for v in values],
            float,
        )
        stddev = None if is_timestamp or len(x) < 2 else x.std(ddof=1)
        return *base_fields, x.mean(), stddev, *np.quantile(x, [0, 0.25, 0.5, 0.75, 1])

    revenue_lines = [x for x in lines if None not in (x["quantity"], x["price"])]
    expected = [
        profile_column(
            "Revenue", "double", [x["quantity"] * x["price"] for x in revenue_lines]
        )
    ]
    for name in {*dtypes, *file_counts}:
        non_null_values = [
            text for text in raw_values[name] if brute_force.parse_field(text, "string")
        ]
        dtype = dtypes.get(name) or infer_narrowest_type(non_null_values)
        values = [brute_force.parse_field(text, dtype) for text in non_null_values]
        expected.append(
            profile_column(
                name, dtype, [value for value in values if value is not None]
            )
        )
    assert_same_rows(import_and_profile_job(spark, files), expected)


def test_imports_append_in_order_and_preserve_extra_columns(spark, tmp_path):
    data_dir = write_csv_files(
        tmp_path, [b"Invoice,kg,Revenue\nA,1,9\nB,NA,9\n", b"KG,Invoice,kg\nx,C,2\n"]
    )
    (tmp_path / "later.csv").write_bytes(b"kg,Invoice,InvoiceDate\n4.5,D,3/7/2024\n")
    import_and_profile_job(spark, data_dir, f"{tmp_path}/out")
    profile_df = import_and_profile_job(
        spark, data_dir, f"{tmp_path}/out", f"{tmp_path}/later.csv"
    )

    stored_df = spark.read.parquet(f"{tmp_path}/out/invoice_lines.parquet").orderBy(
        "row_id"
    )
    assert stored_df.select(
        "row_id", "invoice", "invoice_date", "extras"
    ).collect() == [
        (1, "A", None, {"kg": "1"}),
        (2, "B", None, {}),
        (3, "C", None, {"KG": "x", "kg": "2"}),
        (4, "D", datetime(2024, 3, 7), {"kg": "4.5"}),
    ]
    stats_by_column = {row.column_name: row[1:6] for row in profile_df.collect()}
    assert stats_by_column["kg"] == ("double", 3, 3, 1, 2.5)
    assert stats_by_column["Revenue"] == ("double", 1, 0, 4, None)


@pytest.mark.parametrize("lines_per_run", [1, 4])
def test_files_on_disk_are_split_at_record_boundaries(
    spark, tmp_path, monkeypatch, lines_per_run
):
    monkeypatch.setattr(csv_pieces, "LINES_PER_RUN", lines_per_run)
    contents = [*IRREGULAR_FILES, *map(random_file, range(40))]
    for index, content in enumerate(contents):
        (tmp_path / f"{index:03}.csv").write_bytes(content)
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "400",
        "spark.sql.files.maxPartitionNum": "8",
    }
    with settings(spark, partition_conf):
        actual_df = read_export(spark, str(tmp_path), arrival=0)
    lines = [
        line for content in contents for line in brute_force.parse_csv_lines(content)
    ]
    assert_same_rows(
        actual_df,
        [(row_id, *list(line.values())[2:]) for row_id, line in enumerate(lines)],
    )


def test_long_fields_and_records_are_not_truncated(spark, tmp_path):
    text = 'a "quoted",\nline ' * 100_000
    escaped = text.replace('"', '""')
    content = f'Description,Quantity\n"{escaped}",2{",x" * 100_000}\n'.encode()
    [line] = read_csv_files(spark, write_csv_files(tmp_path, [content])).collect()
    assert (line.description, line.quantity) == (text, 2)


def test_malformed_quoting_does_not_affect_other_files(spark, tmp_path):
    # The first file is deliberately corrupted for the test.
    data_dir = write_csv_files(
        tmp_path, [b'Invoice,Price\n"a"b,1\n"never closed,2\n', b"Invoice\nA\rB\n"]
    )
    lines = read_csv_files(spark, data_dir).collect()
    assert [line.invoice for line in lines if line.file_id == 1] == ["A\rB"]
