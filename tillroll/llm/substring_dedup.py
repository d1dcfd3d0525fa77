"""Deduplicate long word sequences across documents using suffix automata.

The corpus is matched against itself. It is sharded by the ``home`` key from ``passages``, so each
passage is only checked against the one automaton that can match it. Automata for the hottest keys
are broadcast, up to a size limit, to match boilerplate without a shuffle. Every other automaton
is built by the task that receives its passages.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import ragged
from tillroll.llm.frames import select_versioned_documents
from tillroll.llm.passages import (
    PASSAGE_SCHEMA,
    Windows,
    complement_slices,
    with_removed_spans,
)
from tillroll.llm.suffix_automaton import SuffixAutomaton
from tillroll.llm.texts import Texts, struct_array
from tillroll.operators.results import create_local_table
from tillroll.workspace import pin

# A key must hold more than 1/N of all shared text to be broadcast, so at most N keys qualify.
MAX_BROADCAST_SHARDS = 2**14


def remove_repeated_words(
    documents: DataFrame,
    min_words: int = 50,
    broadcast_bytes: int = 2**19,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove word sequences that also occur in an earlier document.

    Returns one row per input row with its id, ``n_words``, ``removed`` word spans and
    ``kept_text``.

    Text is split on ASCII whitespace. A word is removed if it is part of a sequence of at least
    ``min_words`` words that also occurs in the original text of a document with a smaller id. The
    remaining words are joined with single spaces. ``broadcast_bytes`` limits the amount of text
    whose automata are broadcast; they use about 60 times that much memory per worker. It does not
    affect the result.

    Texts are never truncated, and null text is treated as empty. Duplicates within a document or
    between rows with the same id are kept. Rows with a null id are excluded from matching and keep
    all their words. Other columns are ignored, and empty input produces empty output.
    """
    docs = select_versioned_documents(documents, id_col, text_col)
    windows = Windows("word", min_words)
    passages = windows.shared_passages(docs)
    automata = _broadcast_hot_automata(passages, broadcast_bytes)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, contents in Texts.of(batch["content"]).chunks():
                chunk = pa.table(batch[row_slice])
                is_duplicate = _match_broadcast(
                    chunk, contents, automata.value, min_words
                )
                for mask, is_unresolved in (
                    (is_duplicate, False),
                    (~is_duplicate, True),
                ):
                    yield from windows.select(
                        chunk, contents, mask, is_unresolved
                    ).to_batches()

    duplicates = windows.find_repeats(
        pin(passages.mapInArrow(match_batches, PASSAGE_SCHEMA)),
        lambda shard, contents: _match_in_order(shard, contents, min_words),
    )
    remainder = F.arrow_udf(_remove_spans, "n_words long, kept_text string")(
        "text", "removed"
    )
    deduped = with_removed_spans(docs, duplicates).withColumn("rest", remainder)
    return deduped.select(
        F.col("id").alias(id_col), "rest.n_words", "removed", "rest.kept_text"
    )


def _broadcast_hot_automata(passages: DataFrame, max_bytes: int) -> Broadcast:
    """Broadcast a map from each hot ``home`` key to its earliest passage's id and automaton."""
    size = F.length("content").alias("size")
    earliest = F.min(F.struct("id", -F.col("windows"), "version", "start", size))
    key_stats = passages.groupBy("home").agg(
        earliest.alias("first"), F.sum(size).alias("total")
    )
    threshold = (passages.agg(F.sum(size)).first()[0] or 0) / MAX_BROADCAST_SHARDS
    hot_keys = key_stats.filter(
        F.col("total") > F.greatest("first.size", F.lit(threshold))
    )
    selected = []
    for row in sorted(hot_keys.select("total", "first.*").collect(), reverse=True):
        if row.size <= max_bytes:
            selected.append(row.asDict())
            max_bytes -= row.size

    spark = passages.sparkSession
    passage_keys = create_local_table(
        spark, selected, "id long, version long, start long"
    )
    automata = {}
    for row in passages.join(
        F.broadcast(passage_keys), passage_keys.columns, "left_semi"
    ).collect():
        automaton = SuffixAutomaton()
        automaton.add(bytes(row.content).split())
        automata[row.home] = row.id, vars(automaton)
    return spark.sparkContext.broadcast(automata)


def _flag_matched_windows(
    automaton: SuffixAutomaton, words: list[bytes], width: int
) -> np.ndarray:
    """Flag each window whose last word ends a match of at least ``width`` words."""
    return np.array(automaton.matching_statistics(words)[width - 1 :]) >= width


def _match_broadcast(
    passages: pa.Table,
    contents: Texts,
    automata: dict[int, tuple[int, dict]],
    width: int,
) -> np.ndarray:
    offsets = ragged.sizes_to_offsets(passages["windows"].to_numpy())
    is_duplicate = np.zeros(offsets[-1], bool)
    rows = zip(
        passages["home"].to_pylist(),
        passages["id"].to_pylist(),
        contents,
        pairwise(offsets),
    )
    for home_key, doc_id, content, (start, end) in rows:
        reference_id, automaton_fields = automata.get(home_key, (doc_id, None))
        if reference_id < doc_id:
            automaton = SuffixAutomaton(**automaton_fields)
            is_duplicate[start:end] = _flag_matched_windows(
                automaton, content.split(), width
            )
    return is_duplicate


def _match_in_order(passages: pa.Table, contents: Texts, width: int) -> np.ndarray:
    """Per ``home`` key, match each document against an automaton of earlier ones, then add it."""
    ids = passages["id"].to_pylist()
    keys = passages["home"].to_pylist()
    contents = list(contents)
    offsets = ragged.sizes_to_offsets(passages["windows"].to_numpy())
    is_duplicate = np.zeros(offsets[-1], bool)
    for _, key_rows in groupby(
        sorted(range(len(ids)), key=keys.__getitem__), keys.__getitem__
    ):
        automaton, pending = SuffixAutomaton(), []
        for _, doc_rows in groupby(key_rows, ids.__getitem__):
            while pending:
                automaton.add(pending.pop())
            for row in doc_rows:
                words = contents[row].split()
                matched = _flag_matched_windows(automaton, words, width)
                is_duplicate[offsets[row] : offsets[row + 1]] = matched
                if not matched.all():
                    pending.append(words)
    return is_duplicate


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    word_counts, deduped = [], []
    for text, spans in zip(Texts.of(texts), removed.to_pylist()):
        words = text.split()
        word_counts.append(len(words))
        deduped.append(
            b" ".join(
                filter(
                    None, [b" ".join(words[gap]) for gap in complement_slices(spans)]
                )
            )
        )
    kept_text = pa.array(deduped, pa.binary()).view(pa.string())
    return struct_array(n_words=np.array(word_counts, np.int64), kept_text=kept_text)
