"""End-to-end CLI tests, from importing a CSV export to writing results."""

from datetime import date, datetime

import pytest

from tests.support import assert_same_rows
from tillroll import catalog
from tillroll.cli import main
from tillroll.streaming import store
from tillroll.streaming.loads import read_invoices

# Synthetic CSV export.
EXPORT_CSV = """Invoice,Quantity,InvoiceDate,Price,CustomerID,Country
A1,2,2024-03-07 09:05,1.5,7.0,France
A2,1,3/9/2024 9:05,4,7,France
"""


def test_import_then_run_and_load(spark, tmp_path, capsys):
    (tmp_path / "export.csv").write_text(EXPORT_CSV)
    dir_args = ["--data", f"{tmp_path}/data", "--output", f"{tmp_path}/out"]
    main(["import", f"{tmp_path}/missing.csv", f"{tmp_path}/export.csv", *dir_args[:2]])

    with pytest.raises(SystemExit):
        main(["import", f"{tmp_path}/export.csv", *dir_args[:2]])
    assert "already exists" in capsys.readouterr().err

    main(["run", "customer_rfm_calendar", *dir_args])
    output_df = spark.read.parquet(f"{tmp_path}/out/customer_rfm_calendar")
    recency_days = (date.today() - date(2024, 3, 9)).days
    assert_same_rows(output_df, [(7, recency_days, 2, 7.0, 0.0, 0.0, 0.0)])

    main(["apply-load", "monday", *dir_args])
    assert "France" in capsys.readouterr().out


def test_late_arriving_line_preserves_original_invoice_attributes(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(store, "MERGE_FAN_IN", 2)
    late_csv = EXPORT_CSV.splitlines()[0] + "\nA2,1,2024-06-30,4,8,Germany\n"
    for name, content in {"march": EXPORT_CSV, "june": late_csv}.items():
        (tmp_path / f"{name}.csv").write_text(content)
        main(["import", f"{tmp_path}/{name}.csv", "--data", f"{tmp_path}/{name}"])
        main(
            [
                "apply-load",
                name,
                "--data",
                f"{tmp_path}/{name}",
                "--output",
                f"{tmp_path}/out",
            ]
        )
    invoice = (
        read_invoices(spark, f"{tmp_path}/out/invoices")
        .filter("invoice = 'A2'")
        .first()
    )
    assert (invoice.line_count, *invoice[-3:]) == (
        2,
        7,
        "France",
        datetime(2024, 3, 9, 9, 5),
    )

    capsys.readouterr()
    main(["superseded", "--output", f"{tmp_path}/out"])
    superseded_dirs = capsys.readouterr().out.split()
    assert [path.rpartition("/")[2] for path in superseded_dirs] == ["version=0"] * 4


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(catalog.queries())
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["nothing"], "no query 'nothing'"),
        (["monthly_revenue", "--k", "3"], "does not take --k"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "anywhere"])
    assert message in capsys.readouterr().err
