"""CLI for importing exports into a data directory and for listing and running queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException

from tillroll import catalog
from tillroll.session import build_session
from tillroll.sources.exports import (
    find_first_existing_path,
    read_delivery_folders,
    read_export,
)
from tillroll.sources.publish import write_table
from tillroll.sources.tables import create_table, read_lines
from tillroll.sources.workbooks import DEFAULT_SHEET
from tillroll.streaming.loads import (
    refresh_country_summary,
    list_superseded_folders,
    upsert_invoices,
)

# ``run`` options that are forwarded to queries with a parameter of the same name.
QUERY_OPTIONS = [
    "as_of",
    "k",
    "candidates",
    "sheet",
    "model_dir",
    "exports",
    "date_formats",
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On missing input or an invalid option, print an error without a traceback."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"tillroll: {error}\n")


def _list_queries(_: argparse.Namespace) -> None:
    entries = [
        f"{name:34}{catalog.get_query_summary(query)}\n"
        for name, query in catalog.queries().items()
    ]
    sys.stdout.write("".join(entries))


def _run_query(options: argparse.Namespace) -> None:
    query = catalog.queries().get(options.query)
    if query is None:
        raise ValueError(f"there is no query {options.query!r}; see 'tillroll list'")
    parameters = inspect.signature(query).parameters
    kwargs = {
        name: value
        for name in QUERY_OPTIONS
        if (value := vars(options)[name]) is not None
    }
    if unsupported := sorted(kwargs.keys() - parameters.keys()):
        raise ValueError(
            f"{options.query} does not take --{unsupported[0].replace('_', '-')}"
        )
    if "as_of" in parameters:
        kwargs.setdefault("as_of", date.today())
    if "output_dir" in parameters:
        kwargs["output_dir"] = options.output
    result_df = query(build_session(), options.data, **kwargs)
    if options.output and "output_dir" not in parameters:
        result_df = write_table(result_df, options.output, options.query)
    result_df.show(options.rows, truncate=40)


def _import_export(options: argparse.Namespace) -> None:
    spark = build_session()
    path = find_first_existing_path(spark, options.paths)
    lines_df = read_export(
        spark, path, options.sheet, options.arrival, options.date_formats or ()
    )
    create_table(lines_df, options.data, "invoice_lines")


def _import_deliveries(options: argparse.Namespace) -> None:
    for table, pattern in (("csv_files", "*.csv"), ("workbook_files", "*.xlsx")):
        files_df = read_delivery_folders(build_session(), options.root, pattern)
        create_table(files_df, options.data, table)


def _apply_load(options: argparse.Namespace) -> None:
    lines_df = read_lines(build_session(), options.data)
    upsert_invoices(lines_df, options.load_id, f"{options.output}/invoices")
    refresh_country_summary(
        lines_df, options.load_id, f"{options.output}/countries"
    ).show()


def _list_superseded(options: argparse.Namespace) -> None:
    for table in ("invoices", "countries"):
        folders = list_superseded_folders(build_session(), f"{options.output}/{table}")
        sys.stdout.write("".join(f"{folder}\n" for folder in folders))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument("--data", required=True, help="folder of the input tables")
    date_formats_parser = argparse.ArgumentParser(add_help=False)
    date_formats_parser.add_argument(
        "--date-formats", nargs="+", help="further spellings, such as d.M.yyyy"
    )

    subparsers.add_parser("list", help="name and describe the queries").set_defaults(
        command=_list_queries
    )

    run_parser = subparsers.add_parser(
        "run",
        parents=[data_parser, date_formats_parser],
        help="run a query and show its result",
    )
    run_parser.set_defaults(command=_run_query)
    run_parser.add_argument("query")
    run_parser.add_argument(
        "--output", help="folder for the tables that the query writes"
    )
    run_parser.add_argument("--rows", type=int, default=20, help="rows to show")
    run_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="day to count recency to (today)"
    )
    run_parser.add_argument("--k", type=int, help="number of customer segments")
    run_parser.add_argument(
        "--candidates", nargs="+", help="file paths in order of preference"
    )
    run_parser.add_argument("--sheet", help="name of the workbook sheet")
    run_parser.add_argument("--model-dir", help="folder of a saved return model")
    run_parser.add_argument(
        "--exports", help="CSV file or folder to import instead of csv_files"
    )

    import_parser = subparsers.add_parser(
        "import",
        parents=[data_parser, date_formats_parser],
        help="make invoice_lines from an export",
    )
    import_parser.set_defaults(command=_import_export)
    import_parser.add_argument(
        "paths", nargs="+", help="CSV or XLSX files; the first that exists is read"
    )
    import_parser.add_argument(
        "--sheet", default=DEFAULT_SHEET, help="name of the workbook sheet"
    )
    import_parser.add_argument(
        "--arrival", type=int, help="row_id of the first line (the time in nanoseconds)"
    )

    deliveries_parser = subparsers.add_parser(
        "import-deliveries",
        parents=[data_parser],
        help="make csv_files and workbook_files from folders",
    )
    deliveries_parser.set_defaults(command=_import_deliveries)
    deliveries_parser.add_argument(
        "root", help="absolute path with one folder per delivery"
    )

    load_parser = subparsers.add_parser(
        "apply-load",
        parents=[data_parser],
        help="merge new lines into the invoice and country tables",
    )
    load_parser.set_defaults(command=_apply_load)
    load_parser.add_argument(
        "load_id", help="name of the load; a name applied before is skipped"
    )
    load_parser.add_argument(
        "--output", required=True, help="folder of the stored tables"
    )

    superseded_parser = subparsers.add_parser(
        "superseded", help="name stored folders that can be deleted"
    )
    superseded_parser.set_defaults(command=_list_superseded)
    superseded_parser.add_argument(
        "--output", required=True, help="folder of the stored tables"
    )
    return parser
