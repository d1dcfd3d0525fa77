"""Run a corpus query on a data directory: ``python -m tillroll.llm QUERY --data FOLDER``."""

import argparse
from collections.abc import Sequence

from tillroll.llm import queries
from tillroll.session import build_session
from tillroll.sources.publish import write_table

QUERIES = [
    queries.page_texts,
    queries.document_languages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_word_runs,
    queries.repeated_byte_runs,
    queries.benchmark_overlap,
    queries.packed_sequences,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, write the full result if ``--output`` is set, and show the first rows."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="tillroll.llm", description="Corpus queries on Spark."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", help="folder in which the result is saved under its name"
    )
    options = parser.parse_args(argv)
    result_df = queries_by_name[options.query](build_session(), options.data)
    if options.output:
        result_df = write_table(result_df, options.output, options.query)
    result_df.show(truncate=40)


if __name__ == "__main__":
    main()
