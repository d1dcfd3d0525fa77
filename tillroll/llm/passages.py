"""Co-locate all occurrences of each potentially duplicated window of words or bytes.

A window's anchor is its minimizer: the minimum hash of the shorter n-grams inside it. Equal windows
have equal anchors, and adjacent windows usually share one. Windows whose anchor occurs in no other
document are not shuffled. The rest are partitioned by their anchor's routing key (``home``), and
consecutive windows with the same key are shuffled as one *passage*. Hashes are used only for
routing: duplicates are confirmed by an index over the actual passage content.

A passage is a row of ``PASSAGE_SCHEMA``. It covers ``windows`` windows beginning at unit ``start``
of its document. Its ``content`` is null once they are known to occur in an earlier document.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import ragged
from tillroll.llm.frames import materialize_and_release_shuffles
from tillroll.llm.hashing import hash_pairs, hash_windows, mix_bits, sliding_min
from tillroll.llm.sharding import Sharding
from tillroll.llm.tally import FingerprintCounts, map_with_fingerprint_counts
from tillroll.llm.texts import SPANS_TYPE, Texts
from tillroll.operators.joins import fits_broadcast
from tillroll.workspace import pin

PASSAGE_SCHEMA = (
    "id long, version long, start long, windows long, home long, content binary"
)
SHARD_BYTES = 2**19

# Maximum windows per passage. Documents also generate a new candidate routing key at this interval.
_STRETCH = 2048
_ROW_BYTES = 32

# Takes passages sorted by id and their contents. Returns one flag per window, in order,
# indicating whether the window also occurs in a passage with a smaller id.
Matcher = Callable[[pa.Table, Texts], np.ndarray]


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``width`` consecutive words or bytes within a document."""

    unit: Literal["word", "byte"]
    width: int

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("the length threshold must be positive")

    def shared_passages(self, documents: DataFrame) -> DataFrame:
        """Return candidate passages covering every window shared between documents.

        ``documents`` must come from ``select_versioned_documents``.
        """
        passages_df = map_with_fingerprint_counts(
            documents, self._fingerprints, self._passages, PASSAGE_SCHEMA
        )
        return materialize_and_release_shuffles(passages_df)

    def find_repeats(self, passages_df: DataFrame, matcher: Matcher) -> DataFrame:
        """Return ``id``, ``version``, ``start`` and ``end`` of spans found in an earlier document.

        A skewed routing key is split into parts that are matched separately. A window's first
        occurrence in a part may not be its first globally, so it is rekeyed by its own hash,
        deduplicated per id and matched in further rounds. Each round keeps one occurrence per
        part, which quickly removes the skew.
        """
        is_duplicate = F.isnull("content")
        matched_df, has_skew = self._match_round(
            passages_df.where(~is_duplicate), matcher
        )
        duplicates_df = passages_df.union(matched_df).where(is_duplicate)
        if has_skew:
            unresolved_df = matched_df.where(~is_duplicate)
            round_duplicates = []
            matched_df = pin(unresolved_df.dropDuplicates(["id", "home"]))
            while has_skew:
                matched_df, has_skew = self._match_round(
                    matched_df.where(~is_duplicate), matcher
                )
                round_duplicates.append(matched_df.where(is_duplicate))
            confirmed_df = unresolved_df.join(
                reduce(DataFrame.union, round_duplicates), ["id", "home"], "left_semi"
            )
            duplicates_df = duplicates_df.unionByName(confirmed_df)
        end = F.col("start") + F.col("windows") + (self.width - 1)
        return duplicates_df.select("id", "version", "start", end.alias("end"))

    def _match_round(
        self, passages_df: DataFrame, matcher: Matcher
    ) -> tuple[DataFrame, bool]:
        """Return each shard's duplicate and unresolved windows, and whether any key was split."""

        def match_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("id")
            contents = Texts.of(shard["content"])
            is_duplicate = matcher(shard, contents)
            is_split = np.repeat(
                shard["parts"].to_numpy() > 1, shard["windows"].to_numpy()
            )
            duplicates = self.select(shard, contents, is_duplicate, with_content=False)
            unresolved = self.select(
                shard, contents, is_split & ~is_duplicate, with_content=True
            )
            return pa.concat_tables([duplicates, self._one_by_one(unresolved)])

        sharding = Sharding.measure(
            passages_df, F.length("content") + _ROW_BYTES, SHARD_BYTES
        )
        sharded_df = sharding.to_own_part(
            sharding.with_parts(passages_df), "id", "version", "start"
        )
        matched_df = materialize_and_release_shuffles(
            sharded_df.groupBy("shard").applyInArrow(match_shard, PASSAGE_SCHEMA)
        )
        return matched_df, sharding.crowded is not None

    def select(
        self,
        passages: pa.Table,
        contents: Texts,
        window_mask: np.ndarray,
        with_content: bool,
    ) -> pa.Table:
        """Return one passage per run of consecutive windows selected by ``window_mask``."""
        window_counts = passages["windows"].to_numpy()
        passage_indices = ragged.sizes_to_parent_indices(window_counts)
        run_offsets = ragged.find_run_offsets(passage_indices, window_mask)
        run_mask = window_mask[run_offsets[:-1]]
        run_starts = run_offsets[:-1][run_mask]
        run_lengths = np.diff(run_offsets)[run_mask]
        rows = passage_indices[run_starts]
        window_offsets = run_starts - ragged.sizes_to_offsets(window_counts)[rows]
        source = passages.select(["id", "version", "start", "home"]).take(rows)
        content = pa.nulls(len(rows), pa.binary())
        if with_content and len(rows):
            content = self._cut(contents, rows, window_offsets, run_lengths)
        return _table(
            source,
            pc.add(source["start"], window_offsets),
            run_lengths,
            source["home"],
            content,
        )

    def _symbols(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte value or word hash of each unit, and the offsets of the texts."""
        if self.unit == "byte":
            return texts.data, texts.bounds
        words = texts.words()
        return words.hashes(), words.bounds

    def _cut(
        self,
        texts: Texts,
        rows: np.ndarray,
        starts: np.ndarray,
        window_counts: np.ndarray,
    ) -> pa.Array:
        """Extract the bytes of ``window_counts`` windows from unit ``starts`` of texts ``rows``."""
        last_units = starts + window_counts + self.width - 2
        if self.unit == "byte":
            text_offsets = texts.bounds[rows]
            return texts.slices(
                text_offsets + starts, text_offsets + last_units + 1
            ).to_arrow()
        words = texts.words()
        text_offsets = words.bounds[rows]
        return texts.slices(
            words.starts[text_offsets + starts], words.ends[text_offsets + last_units]
        ).to_arrow()

    def _anchors(
        self, texts: Texts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, text index, start and end of each run of windows sharing an anchor."""
        symbols, text_offsets = self._symbols(texts)
        ngrams_per_window = 2 * self.width // 5 + 1
        minimizers = sliding_min(
            hash_windows(symbols, self.width - ngrams_per_window + 1), ngrams_per_window
        )
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1 : len(minimizers)] = minimizers[1:] != minimizers[:-1]
        is_boundary[text_offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        rows = ragged.sizes_to_parent_indices(
            np.diff(np.searchsorted(run_offsets, text_offsets))
        )
        starts = run_offsets[:-1]
        ends = np.minimum(run_offsets[1:], text_offsets[rows + 1] - self.width + 1)
        in_bounds = starts < ends
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        rows = rows[in_bounds]
        return (
            mix_bits(minimizers[starts]),
            rows,
            starts - text_offsets[rows],
            ends - text_offsets[rows],
        )

    def _fingerprints(
        self, documents: pa.Table, texts: Texts
    ) -> tuple[np.ndarray, np.ndarray]:
        anchors, rows, starts, _ = self._anchors(texts)
        # Deduplicate anchors per document, since repeats within one document are not shared.
        is_first = ~pd.Index(anchors + mix_bits(rows)).duplicated()
        doc_ids = documents["id"].to_numpy()[rows[is_first]]
        return anchors[is_first], hash_pairs(doc_ids, starts[is_first] // _STRETCH)

    def _passages(
        self, documents: pa.Table, texts: Texts, anchor_counts: FingerprintCounts
    ) -> pa.Table:
        anchors, rows, starts, ends = self._anchors(texts)
        counts, routing_keys = anchor_counts.look_up(anchors)
        run_offsets = ragged.find_run_offsets(rows, routing_keys, counts > 1)
        is_shared = counts[run_offsets[:-1]] > 1
        first = run_offsets[:-1][is_shared]
        last = run_offsets[1:][is_shared] - 1

        passage_counts = -((starts[first] - ends[last]) // _STRETCH)
        first = np.repeat(first, passage_counts)
        last = np.repeat(last, passage_counts)
        passage_starts = starts[first] + _STRETCH * ragged.ranges(0, passage_counts)
        window_counts = np.minimum(ends[last] - passage_starts, _STRETCH)
        source = documents.select(["id", "version"]).take(rows[first])
        content = self._cut(texts, rows[first], passage_starts, window_counts)
        return _table(
            source, passage_starts, window_counts, routing_keys[first], content
        )

    def _one_by_one(self, passages: pa.Table) -> pa.Table:
        """Explode passages into one row per window, keyed by the hash of the whole window."""
        contents = Texts.of(passages["content"])
        window_counts = passages["windows"].to_numpy()
        rows = ragged.sizes_to_parent_indices(window_counts)
        window_offsets = ragged.ranges(0, window_counts)
        symbols, text_offsets = self._symbols(contents)
        routing_keys = hash_windows(symbols, self.width)[
            text_offsets[rows] + window_offsets
        ].view(np.int64)
        source = passages.select(["id", "version", "start"]).take(rows)
        ones = np.ones_like(rows)
        content = self._cut(contents, rows, window_offsets, ones)
        return _table(
            source, pc.add(source["start"], window_offsets), ones, routing_keys, content
        )


def with_removed_spans(documents: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Add a ``removed`` column with each document's duplicate spans, merged and sorted.

    ``documents`` must come from ``select_versioned_documents``.
    """
    window_spec = Window.partitionBy("id", "version").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = pin(
        duplicates_df.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("id", "version", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )
    removed = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    doc_spans_df = spans_df.groupBy("id", "version").agg(removed)
    if fits_broadcast(spans_df):
        doc_spans_df = F.broadcast(doc_spans_df)
    joined_df = documents.join(doc_spans_df, ["id", "version"], "left")
    return joined_df.withColumn(
        "removed", F.coalesce("removed", F.array().cast(SPANS_TYPE))
    )


def complement_slices(spans: list[dict[str, int]]) -> list[slice]:
    """Return the slices before, between and after ``spans``, which must be sorted."""
    ends = [span["end"] for span in spans]
    starts = [span["start"] for span in spans]
    return list(map(slice, [0, *ends], [*starts, None]))


def _table(
    source: pa.Table,
    starts: np.ndarray,
    window_counts: np.ndarray,
    routing_keys: np.ndarray,
    content: pa.Array,
) -> pa.Table:
    columns = [
        source["id"],
        source["version"],
        starts,
        window_counts,
        routing_keys,
        content,
    ]
    return pa.table(columns, ["id", "version", "start", "windows", "home", "content"])
