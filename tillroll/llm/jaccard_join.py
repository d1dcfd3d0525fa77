"""Near-duplicate detection: an exact Jaccard self-join on word shingles using PartEnum signatures.

1. Count all signatures. Most documents have no candidate match and are pruned here.
2. Link identical sets directly and keep one representative of each.
3. Shuffle the remaining sets to the buckets (``home``) of their required signatures. Each task
   verifies the sets that share a signature and emits a spanning forest instead of all pairs.
4. Split skewed buckets into parts, replicating the highest-support member to connect them. Members
   left outside the bucket's largest component are then compared with all others in a block join, so
   no match is missed. Members with too many unique shingles to reach the threshold are pruned first.

Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import ragged
from tillroll.llm.components import connected_components
from tillroll.llm.frames import (
    filter_by_keys,
    select_versioned_documents,
    materialize_and_release_shuffles,
)
from tillroll.llm.hashing import hash_windows, mix_bits
from tillroll.llm.partenum import Signatures, tolerance
from tillroll.llm.sharding import Sharding, assign_block_join_shards
from tillroll.llm.tally import FingerprintCounts, map_with_fingerprint_counts
from tillroll.llm.texts import Texts, map_texts
from tillroll.operators.joins import join_skewed_lookup, broadcast_if_small
from tillroll.workspace import pin

SHARD_BYTES = 4 * 2**20

_CANDIDATE_SCHEMA = (
    "id long, shingles binary, signatures array<long>, homes array<long>, support long"
)
# Added to each set's size estimate to cap a shard at a few thousand sets, however small they are.
_MEMBER_OVERHEAD_BYTES = 1024


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles`` and ``component_id`` of each input row.

    Texts are ASCII-lowercased and split on ASCII whitespace. Each document is represented by its
    set of ``shingle_words``-word shingles, or by a single shingle if it has fewer words. Two
    documents match if their Jaccard similarity is greater than or equal to ``threshold``.
    ``component_id`` is the smallest id in the document's connected component, including its own.

    Texts are never truncated. Null and blank texts have empty sets and match nothing. A row with a
    null id matches nothing and has a null component. Rows with the same id share a component.
    Other columns are ignored, and empty input gives an empty result.
    """
    rule = _Rule.of(shingle_words, threshold)
    df = select_versioned_documents(documents, id_col, text_col)
    sizes = df.select(
        "id", map_texts(rule.set_sizes, "text", "long").alias("n_shingles")
    )
    return sizes.join(
        broadcast_if_small(_find_components(df, rule)), "id", "left"
    ).select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose id is null or the smallest in their group, with all their columns."""
    rule = _Rule.of(shingle_words, threshold)
    duplicates_df = _find_components(
        select_versioned_documents(documents, id_col, text_col), rule
    )
    return filter_by_keys(documents, duplicates_df, {"id": F.col(id_col)}, "left_anti")


@dataclass(frozen=True)
class _Rule:
    """Near-duplicate match criteria and the executor-side steps that evaluate them."""

    shingle_words: int
    threshold: Fraction

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> "_Rule":
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be positive and threshold within (0, 1]"
            )
        return cls(shingle_words, Fraction(threshold).limit_denominator(10**6))

    def sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct shingle hashes of each text, and per-text offsets."""
        words = texts.ascii_lower().words()
        # Zero-pad short texts to the length of one shingle.
        padded_offsets = ragged.sizes_to_offsets(
            np.maximum(words.counts, self.shingle_words)
        )
        word_hashes = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes[ragged.ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.where(
            words.counts > 0, np.diff(padded_offsets) - self.shingle_words + 1, 0
        )
        shingles = hash_windows(word_hashes, self.shingle_words)[
            ragged.ranges(padded_offsets[:-1], counts)
        ]
        offsets = ragged.sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        unique_idx = ragged.find_run_offsets(
            ragged.sizes_to_parent_indices(counts), shingles
        )[:-1]
        return shingles[unique_idx], np.searchsorted(unique_idx, offsets)

    def set_sizes(self, texts: Texts) -> pa.Array:
        return pa.array(np.diff(self.sets(texts)[1]))

    def fingerprints(
        self, batch: pa.Table, texts: Texts
    ) -> tuple[np.ndarray, np.ndarray]:
        signatures = Signatures.of(*self.sets(texts), self.threshold)
        return (
            signatures.values.ravel(),
            mix_bits(batch["id"].to_numpy())[signatures.set_of_each()],
        )

    def candidates(
        self, batch: pa.Table, texts: Texts, frequencies: FingerprintCounts
    ) -> pa.Table:
        """Return the sets that may have a match.

        ``support`` sums signature frequencies, so it is high for sets typical of a large bucket.
        """
        shingles, offsets = self.sets(texts)
        signatures = Signatures.of(shingles, offsets, self.threshold)
        values = signatures.values.ravel()
        counts, buckets = frequencies.look_up(values)
        needed = signatures.needed(counts)
        sizes = np.bincount(signatures.set_of_each()[needed], minlength=len(texts))
        list_offsets = ragged.sizes_to_offsets(sizes)
        columns = {
            "id": batch["id"],
            "shingles": Texts(shingles.view(np.uint8), 8 * offsets).to_arrow(),
            "signatures": ragged.to_lists(values[needed].view(np.int64), list_offsets),
            "homes": ragged.to_lists(buckets[needed], list_offsets),
            "support": ragged.segment_sums(counts[needed], list_offsets),
        }
        return pa.table(columns).filter(sizes > 0)

    def verify(self, shard: pa.Table) -> pa.Table:
        """Verify a shard's candidates and return edges between connected ``label`` values."""
        shard = shard.sort_by([("home", "ascending"), ("support", "descending")])
        sets = Texts.of(shard["shingles"])
        sets = np.split(sets.data.view(np.uint64), sets.bounds[1:-1] // 8)
        signatures, offsets = ragged.from_lists(shard["signatures"])
        signatures = np.split(signatures, offsets[1:-1])
        initial_labels = shard["label"].to_numpy()
        labels = initial_labels.copy()
        for start, end in pairwise(
            ragged.find_run_offsets(shard["home"].to_numpy()).tolist()
        ):
            if (labels[start:end] != labels[start]).any():
                self._unite(sets[start:end], signatures[start:end], labels[start:end])
        return pa.table({"high": initial_labels, "low": labels}).filter(
            initial_labels != labels
        )

    def _unite(
        self, sets: list[np.ndarray], signatures: list[np.ndarray], labels: np.ndarray
    ) -> None:
        """Assign connected sets their minimum label, comparing only sets that share a signature."""
        sizes = np.array([len(shingles) for shingles in sets])
        # Diffing against a reference set preserves pairwise symmetric differences and leaves
        # much smaller sets to compare.
        diffs = [
            np.setxor1d(shingles, sets[0], assume_unique=True) for shingles in sets
        ]
        lengths = np.array([len(diff) for diff in diffs])
        offsets = ragged.sizes_to_offsets(lengths)
        unique_shingles, features = np.unique(
            np.concatenate(diffs), return_inverse=True
        )
        probe_mask = np.zeros(len(unique_shingles), bool)
        shared_counts = ragged.segment_sums(
            np.bincount(features)[features] > 1, offsets
        )
        signature_index = _SignatureIndex(signatures)

        for i in range(1, len(sets)):
            max_distance = tolerance(sizes[i] + sizes[:i], self.threshold)
            min_overlap = (lengths[i] + lengths[:i] - max_distance) / 2
            may_match = np.minimum(shared_counts[i], shared_counts[:i]) >= min_overlap
            may_match &= labels[:i] != labels[i]
            if not may_match.any():
                continue
            candidates = np.flatnonzero(may_match & signature_index.before(i))
            probe_features = features[offsets[i] : offsets[i + 1]]
            probe_mask[probe_features] = True
            hits = probe_mask[
                features[ragged.ranges(offsets[candidates], lengths[candidates])]
            ]
            probe_mask[probe_features] = False
            matches = candidates[
                ragged.segment_sums(hits, ragged.sizes_to_offsets(lengths[candidates]))
                >= min_overlap[candidates]
            ]
            if len(matches):
                labels_to_merge = labels[np.append(matches, i)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()


class _SignatureIndex:
    """An inverted index from each signature to the sets that have it, in input order."""

    def __init__(self, signatures: list[np.ndarray]) -> None:
        counts = np.array([len(values) for values in signatures])
        flat = np.concatenate(signatures)
        order = np.argsort(flat, kind="stable")
        self._bounds = ragged.sizes_to_offsets(counts)
        self._holders = ragged.sizes_to_parent_indices(counts)[order]
        self._buckets = np.searchsorted(flat[order], flat)
        self._ahead = np.argsort(order) - self._buckets

    def before(self, set_idx: int) -> np.ndarray:
        """Return a mask of the earlier sets that share a signature with the set at ``set_idx``."""
        span = slice(self._bounds[set_idx], self._bounds[set_idx + 1])
        mask = np.zeros(set_idx + 1, bool)
        mask[self._holders[ragged.ranges(self._buckets[span], self._ahead[span])]] = (
            True
        )
        return mask[:set_idx]


def _find_components(df: DataFrame, rule: _Rule) -> DataFrame:
    """Return ``id`` and ``component`` for each document connected to one with a smaller id."""

    def verify_shards(sharded_df: DataFrame) -> DataFrame:
        shards = sharded_df.groupBy("shard")
        return shards.applyInArrow(
            lambda shard: rule.verify(shard), "high long, low long"
        )

    candidates = map_with_fingerprint_counts(
        df, rule.fingerprints, rule.candidates, _CANDIDATE_SCHEMA
    )
    derived_cols = {
        "digest": F.unhex(F.sha2("shingles", 256)),
        "homes": F.array_distinct("homes"),
    }
    candidates = materialize_and_release_shuffles(candidates.withColumns(derived_cols))
    min_ids = candidates.groupBy("digest").agg(F.min("id").alias("label"))
    candidates = join_skewed_lookup(candidates, min_ids, "digest", "id")
    exact_edges = (
        candidates.filter("id > label").select("id", "label").toDF("high", "low")
    )

    members = candidates.filter("id = label").withColumn("home", F.explode("homes"))
    members = members.withColumn("set_id", F.xxhash64("digest")).drop("homes", "digest")
    sharding = Sharding.measure(members, _estimate_member_bytes(), SHARD_BYTES)
    members = sharding.with_parts(members)
    sharded_df = sharding.to_own_part(members, "set_id")
    if sharding.crowded is None:
        return connected_components(exact_edges.union(verify_shards(sharded_df)))

    skewed_df = members.filter("parts > 1")
    hub_ids = skewed_df.groupBy("home").agg(
        F.max(F.struct("support", "set_id")).set_id.alias("hub")
    )
    hubs = (
        join_skewed_lookup(skewed_df, hub_ids, "home", "id")
        .filter("set_id = hub")
        .drop("hub")
    )
    sharded_df = sharded_df.unionByName(sharding.to_every_part(hubs))
    components = connected_components(exact_edges.union(verify_shards(sharded_df)))

    skewed_df = skewed_df.join(broadcast_if_small(components), "id", "left")
    skewed_df = skewed_df.withColumn("label", F.coalesce("component", "id")).drop(
        "component"
    )
    unresolved_df, partners_df = _find_unresolved_candidates(skewed_df, rule.threshold)
    missed_edges = pin(
        verify_shards(
            assign_block_join_shards(
                unresolved_df,
                partners_df,
                "set_id",
                _estimate_member_bytes(),
                SHARD_BYTES,
            )
        )
    )
    if missed_edges.count() == 0:
        return components
    return connected_components(missed_edges.union(components.toDF("high", "low")))


def _estimate_member_bytes() -> Column:
    return F.octet_length("shingles") + _MEMBER_OVERHEAD_BYTES


def _find_unresolved_candidates(
    skewed_df: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates outside their bucket's largest component, and their potential matches.

    The overlap of two sets is bounded by the smaller of their ``shared`` counts: the number of
    shingles that also occur in another member of the bucket. This bound prunes most edited copies
    and texts that only share boilerplate.
    """
    component_sizes = skewed_df.groupBy("home", "label").count()
    largest_label = F.max(F.struct("count", "label")).label.alias("main")
    disconnected_buckets = (
        component_sizes.groupBy("home")
        .agg(largest_label, F.count("*").alias("labels"))
        .filter("labels > 1")
    )
    skewed_df = skewed_df.join(
        broadcast_if_small(pin(disconnected_buckets.drop("labels"))), "home"
    )

    shingles = F.explode(map_texts(_unpack_sets, "shingles", "array<long>")).alias(
        "shingle"
    )
    shingle_counts = skewed_df.select("home", "set_id", shingles).groupBy(
        "home", "shingle"
    )
    shingle_counts = shingle_counts.agg(
        F.min("set_id").alias("set_id"), F.count("*").alias("holders")
    )
    unique_counts = pin(
        shingle_counts.filter("holders = 1").groupBy("home", "set_id").count()
    )
    skewed_df = skewed_df.join(
        broadcast_if_small(unique_counts), ["home", "set_id"], "left"
    )
    size = F.expr("octet_length(shingles) div 8")
    skewed_df = skewed_df.withColumns(
        {"size": size, "shared": size - F.zeroifnull("count")}
    )

    def filter_by_overlap_bound(df: DataFrame, other_df: DataFrame) -> DataFrame:
        min_sizes = other_df.groupBy("home", "shared").agg(F.min("size"))
        min_sizes = broadcast_if_small(
            pin(min_sizes.toDF("other_home", "other_shared", "other_size"))
        )
        max_overlap = F.least("shared", "other_shared")
        min_union = F.col("size") + F.col("other_size") - max_overlap
        may_match = (
            max_overlap * threshold.denominator >= min_union * threshold.numerator
        )
        return pin(
            df.join(
                min_sizes,
                (F.col("home") == F.col("other_home")) & may_match,
                "left_semi",
            )
        )

    unresolved_df = filter_by_overlap_bound(
        skewed_df.filter("label != main"), skewed_df
    )
    return unresolved_df, filter_by_overlap_bound(skewed_df, unresolved_df)


def _unpack_sets(sets: Texts) -> pa.Array:
    return ragged.to_lists(sets.data.view(np.int64), sets.bounds // 8)
