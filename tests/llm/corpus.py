"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import read_input_rows

Row = tuple[int | None, str | None]

_ID = pa.int64()
_TEXT = pa.string()
_FLAG = pa.int32()
TABLES = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "labels": {"doc_id": _ID, "quality": _FLAG, "toxic": _FLAG},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
    "benchmark": {"item_id": _ID, "text": _TEXT},
}

# Names the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    """id version block home shard parts content lane row label count start length spans
removed score kept keep_id sha256 component n_words n_hit hits toxic""".split()
)

_NUMBERED_WORDS_TEXT = " ".join(f"word {number}" for number in range(40))
EDGE_CASE_ROWS: list[Row] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "x"),
    (904, "X"),
    (905, _NUMBERED_WORDS_TEXT),
    (905, _NUMBERED_WORDS_TEXT),
    (None, _NUMBERED_WORDS_TEXT),
    (None, None),
    (906, _NUMBERED_WORDS_TEXT.replace(" ", "\n ")),
    (907, "Ünï çödé\x00 漢字 😀 " * 30),
    (907, "the same id with another text"),
    (908, "ünï çödé\x00 漢字 😀 " * 30),
    (2**63 - 1, "a" * 3000),
    (-(2**63), "a" * 70),
]


def generate_random_text(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> str:
    """Generate a string of random, space-separated words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words) + 1)
        words[i : i + rng.randrange(2)] = generate_random_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def generate_overlapping_rows(seed: int) -> list[Row]:
    """Generate near/exact duplicate groups (one large), rows sharing a passage, and edge cases."""
    rng = random.Random(seed)
    passage = generate_random_text(rng, 30)
    texts = [
        f"{generate_random_text(rng, 20)} {passage} {generate_random_text(rng, n % 7)}"
        for n in range(40)
    ]
    texts += [generate_random_text(rng, 80, vocabulary=2) for _ in range(10)]
    for num_words, num_copies in [
        (150, 90),
        (400, 5),
        (60, 20),
        (25, 6),
        (12, 6),
        (4, 4),
        (2, 3),
    ]:
        original = generate_random_text(rng, num_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(6))
            for _ in range(num_copies)
        ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def read_document_rows(data_dir: str) -> list[Row]:
    """Read (doc_id, text) pairs from the documents table in ``data_dir``."""
    return [
        (row["doc_id"], row["text"]) for row in read_input_rows(data_dir, "documents")
    ]


def documents(
    spark: SparkSession, rows: Sequence[Row], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and extra columns that test for name collisions."""
    table = _table({"doc_id": _ID, "text": _TEXT}, rows)
    df = spark.createDataFrame(table, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(data_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, column_types in TABLES.items():
        pq.write_table(
            _table(column_types, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _table(column_types: dict[str, pa.DataType], rows: Sequence[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
