"""Find which of each document's fingerprints occur more than once in the corpus.

Documents are hash-partitioned into size-bounded blocks, and the fingerprint space is split into
the same number of key ranges. Each block pre-aggregates its counts and sends one request row of
arrays to each range. The range sums the counts and responds only for duplicate fingerprints. Even
a very common fingerprint therefore costs one entry per block, and a unique one needs no response.

Within a range, fingerprints are truncated to 32 bits. Collisions are counted together, which can
produce false positives for the caller to verify, but never false negatives.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import ragged
from tillroll.llm.texts import Texts

BLOCK_BYTES_SETTING = "spark.tillroll.llm.blockBytes"
DEFAULT_BLOCK_BYTES = 8 * 2**20

_MESSAGE_SCHEMA = (
    "block long, key_range long, keys array<int>, counts array<int>, homes array<int>"
)
_MAX_COUNT = 2**31 - 1
_ROW_BYTES = 32


@dataclass(frozen=True)
class FingerprintCounts:
    """Corpus-wide counts for the duplicate fingerprints in one block."""

    ranges: int
    keys: pd.Index
    counts: np.ndarray
    homes: np.ndarray

    def look_up(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each fingerprint's count and the ``home`` key shared by all its occurrences."""
        idx = self.keys.get_indexer(_build_range_keys(fingerprints, self.ranges))
        matched = np.flatnonzero(idx >= 0)
        counts = np.ones(len(idx), np.int64)
        home_keys = np.zeros(len(idx), np.int64)
        counts[matched], home_keys[matched] = (
            self.counts[idx[matched]],
            self.homes[idx[matched]],
        )
        return counts, home_keys


def map_with_fingerprint_counts(
    documents: DataFrame,
    hash_fn: Callable[[pa.Table, Texts], tuple[np.ndarray, np.ndarray]],
    map_fn: Callable[[pa.Table, Texts, FingerprintCounts], pa.Table],
    schema: str,
) -> DataFrame:
    """Count fingerprints across all documents, then apply ``map_fn`` with those counts.

    ``documents`` must come from ``select_versioned_documents``. Rows with a null id and duplicate
    rows are dropped. Both callbacks receive a chunk of rows and their texts.

    ``hash_fn`` returns 64-bit fingerprints and a candidate ``home`` key for each: a hash used to
    co-locate the fingerprint's occurrences. One candidate is selected per fingerprint.
    """
    spark = documents.sparkSession
    documents = documents.where(F.isnotnull("id"))
    total_bytes = (
        documents.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    )
    block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))
    num_blocks = max(
        total_bytes // block_bytes + 1, 4 * spark.sparkContext.defaultParallelism
    )
    block_id = F.pmod(F.xxhash64("id", "version"), F.lit(num_blocks))
    blocks = documents.withColumn("block", block_id).repartition("block").distinct()

    def build_requests(rows: pa.Table) -> pa.Table:
        results = [
            hash_fn(rows[idx], texts) for idx, texts in Texts.of(rows["text"]).chunks()
        ]
        keys = np.concatenate(
            [_build_range_keys(hashes, num_blocks) for hashes, _ in results]
        )
        home_keys = np.concatenate(
            [home_keys.astype(np.int32) for _, home_keys in results]
        )
        order = np.argsort(keys)
        offsets = ragged.find_run_offsets(keys[order])
        keys, home_keys = keys[order[offsets[:-1]]], np.minimum.reduceat(
            home_keys[order], offsets[:-1]
        )
        # Sort by home key within each range so that equal values compress well in the shuffle.
        order = np.argsort(keys >> 32 << 32 | home_keys.view(np.uint32))
        block_ids = np.full(len(keys), rows["block"][0].as_py())
        return _pack_messages(
            block_ids, keys[order], np.diff(offsets)[order], home_keys[order]
        )

    def map_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        _, keys, counts, home_keys = _unpack_messages(responses)
        lookup = FingerprintCounts(num_blocks, pd.Index(keys), counts, home_keys)
        chunks = Texts.of(rows["text"]).chunks()
        return pa.concat_tables(
            [map_fn(rows[idx], texts, lookup) for idx, texts in chunks]
        )

    requests = blocks.groupBy("block").applyInArrow(build_requests, _MESSAGE_SCHEMA)
    responses = requests.groupBy("key_range").applyInArrow(
        _aggregate_count_requests, _MESSAGE_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(map_block, schema)
    )


def _build_range_keys(fingerprints: np.ndarray, num_ranges: int) -> np.ndarray:
    """Replace the high 32 bits of each fingerprint with the index of its key range."""
    key_range = (fingerprints >> np.uint64(32)) * np.uint64(num_ranges) >> np.uint64(32)
    return (key_range << np.uint64(32) | fingerprints.astype(np.uint32)).view(np.int64)


def _aggregate_count_requests(questions: pa.Table) -> pa.Table:
    block_ids, keys, counts, home_keys = _unpack_messages(questions)
    order = np.argsort(keys)
    offsets = ragged.find_run_offsets(keys[order])
    group = np.empty(len(keys), np.int64)
    group[order] = ragged.sizes_to_parent_indices(np.diff(offsets))
    totals = np.add.reduceat(counts[order], offsets[:-1], dtype=np.int64).clip(
        max=_MAX_COUNT
    )
    min_home_keys = np.minimum.reduceat(home_keys[order], offsets[:-1])
    idx = np.flatnonzero(totals[group] > 1)
    return _pack_messages(
        block_ids[idx], keys[idx], totals[group[idx]], min_home_keys[group[idx]]
    )


def _pack_messages(
    block_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray, home_keys: np.ndarray
) -> pa.Table:
    """Pack consecutive entries with the same block and key range into one row of arrays."""
    offsets = ragged.find_run_offsets(block_ids, keys >> 32)
    arrays = {"keys": keys, "counts": counts, "homes": home_keys}
    lists = {
        name: ragged.to_lists(flat.astype(np.int32), offsets)
        for name, flat in arrays.items()
    }
    return pa.table(
        {
            "block": block_ids[offsets[:-1]],
            "key_range": keys[offsets[:-1]] >> 32,
            **lists,
        }
    )


def _unpack_messages(
    messages: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the output of ``_pack_messages`` into block ids, keys, counts and home keys."""
    low_bits, offsets = ragged.from_lists(messages["keys"])
    sizes = np.diff(offsets)
    return (
        np.repeat(messages["block"].to_numpy(), sizes),
        np.repeat(messages["key_range"].to_numpy() << 32, sizes)
        | low_bits.view(np.uint32),
        ragged.from_lists(messages["counts"])[0],
        ragged.from_lists(messages["homes"])[0],
    )
