"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Text is normalised by splitting it into words, lowercasing A to Z and delimiting each word with
single spaces. A word is a run of ASCII letters, ASCII digits and non-ASCII characters. The
automaton indexes every word n-gram of every benchmark item, so one scan of a document finds all
matches.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillroll.llm.frames import text_or_empty, temp_column_name, with_struct_fields
from tillroll.llm.texts import Texts
from tillroll.workspace import pin

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else 32 for byte in range(256)
).lower()
_CONTAMINATION_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "hits array<struct<first_word: long, end_word: long, start: long, end: long>>"
)


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    max_automaton_bytes: int = 2**22,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Add the contamination columns ``n_words``, ``n_hit``, ``item_ids`` (sorted) and ``hits``.

    Benchmark texts are split into n-grams of ``window_words`` words; a shorter text forms a single
    n-gram. Pass multiple ``item_text_cols`` to cover questions and answers. A hit is a maximal span
    of words covered by matching n-grams, with its word and character offsets in the original text.

    The total n-gram size is estimated first. If it exceeds ``max_automaton_bytes`` (the automaton
    uses about 60 times that much memory per worker), the benchmark is sharded and the documents
    are scanned once per shard, with the same result.

    Texts are never truncated. Null and empty texts in either input have no words. An item with a
    null ID produces hits but is omitted from ``item_ids``. Benchmark items are deduplicated, while
    duplicate documents each keep their row. Existing columns with the output names are replaced.
    An empty benchmark produces no hits, and an empty ``documents_df`` produces no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    item_text = F.explode(
        F.array([text_or_empty(name).cast("binary") for name in item_text_cols])
    )
    items_df = benchmark_df.select(F.col(item_id_col).cast("string"), item_text).toDF(
        "item", "text"
    )
    items_df = pin(items_df.distinct())
    estimated_bytes = window_words * (
        items_df.agg(F.sum(F.length("text") + 2)).first()[0] or 0
    )
    num_shards = estimated_bytes // max_automaton_bytes + 1

    result_col = temp_column_name()
    scanned_df = documents_df.withColumn(
        result_col, F.lit(None).cast(StructType.fromDDL(_CONTAMINATION_SCHEMA))
    )
    for shard in range(num_shards):
        shard_items = items_df.where(
            F.pmod(F.xxhash64("item", "text"), F.lit(num_shards)) == shard
        ).collect()
        automaton = documents_df.sparkSession.sparkContext.broadcast(
            _build_automaton(shard_items, window_words)
        )
        scan_result = _scan_for_contamination(
            automaton, text_or_empty(text_col), F.col(result_col)
        )
        scanned_df = (pin(scanned_df) if shard else scanned_df).withColumn(
            result_col, scan_result
        )
    return with_struct_fields(scanned_df, F.col(result_col)).drop(result_col)


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
) -> DataFrame:
    """Drop documents with any ``find_contamination`` hits, preserving all input columns."""
    wrapped_df = documents_df.select(F.struct("*").alias("row"))
    scanned_df = find_contamination(
        wrapped_df, benchmark_df, window_words, text_col=f"row.{text_col}"
    )
    return scanned_df.where("n_hit = 0").select("row.*")


def _split_normalized_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_padded_words(words: list[bytes]) -> str:
    """Join words using one character per byte, padding with spaces to match only whole words."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_automaton(
    items: Iterable[tuple[str | None, bytes]], window_words: int
) -> ahocorasick.Automaton:
    """Build an automaton mapping each n-gram to its word count and the IDs of its source items."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = _split_normalized_words(bytes(text))
        for start in range(max(len(words) - window_words + 1, 1) if words else 0):
            item_ids_by_ngram[
                _join_padded_words(words[start : start + window_words])
            ].add(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        automaton.add_word(ngram, (ngram.count(" ") - 1, tuple(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _scan_for_contamination(
    automaton: Broadcast, text: Column, previous_result: Column
) -> Column:
    """Scan text with one shard's automaton and merge the matches into ``previous_result``."""
    schema = StructType.fromDDL(_CONTAMINATION_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def scan(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        rows = zip(Texts.of(texts), previous_results.to_pylist())
        return pa.array(
            [_match_text(automaton.value, *row) for row in rows], arrow_type
        )

    return F.arrow_udf(scan, schema)(text, previous_result)


def _match_text(
    automaton: ahocorasick.Automaton, text: bytes, previous_result: dict | None
) -> dict:
    words = _split_normalized_words(text)
    normalized_text = _join_padded_words(words)
    item_ids = set(previous_result["item_ids"]) if previous_result else set()
    spans = (
        [(hit["first_word"], hit["end_word"]) for hit in previous_result["hits"]]
        if previous_result
        else []
    )
    position = word_offset = 0
    for match_end, (ngram_length, matched_ids) in (
        automaton.iter(normalized_text) if len(automaton) else ()
    ):
        word_offset += normalized_text.count(" ", position, match_end)
        position = match_end
        spans.append((word_offset - ngram_length, word_offset))
        item_ids.update(matched_ids)

    merged_spans: list[list[int]] = []
    for start, end in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        else:
            merged_spans.append([start, end])
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in merged_spans),
        "item_ids": sorted(item_ids),
        "hits": _add_char_offsets(text, merged_spans) if merged_spans else [],
    }


def _add_char_offsets(
    text: bytes, spans: list[list[int]]
) -> list[tuple[int, int, int, int]]:
    """Extend sorted word spans with their character offsets in the original text."""
    word_byte_spans = [word.span() for word in _WORD.finditer(text)]
    hits, byte_offset, char_offset = [], 0, 0
    for first_word, end_word in spans:
        start_byte = word_byte_spans[first_word][0]
        end_byte = word_byte_spans[end_word - 1][1]
        start_char = char_offset + len(
            text[byte_offset:start_byte].decode(errors="replace")
        )
        byte_offset = end_byte
        char_offset = start_char + len(
            text[start_byte:end_byte].decode(errors="replace")
        )
        hits.append((first_word, end_word, start_char, char_offset))
    return hits
