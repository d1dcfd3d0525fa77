"""Weak supervision for the toxicity tagger: infer token labels from document-level labels."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import ragged
from tillroll.llm.frames import materialize_and_release_shuffles, text_or_empty
from tillroll.llm.hashing import hash_prefixes, hash_slices
from tillroll.llm.texts import SPANS_TYPE, Texts, map_texts
from tillroll.llm.tokens import STEM_BYTES, Tokens
from tillroll.workspace import pin

CUES_PER_DOCUMENT = 3
MIN_TOP_CUE_PRECISION = 0.4

_HASH_BUCKETS = 2**20
_TASK_TEXT_BYTES = 2**24
_MAX_PENDING_BYTES = 2**24
# Words at least this long are shuffled as a hash plus a prefix of this size that covers all stems.
_LONG_WORD_BYTES = 16
_LOW_32_BITS_MASK = 2**32 - 1


def spans_from_document_labels(
    labelled_df: DataFrame,
    min_precision: float = 0.6,
    max_cues: int = 100_000,
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """Build training rows (``text``, ``toxic``, ``spans``) from binary document-level labels.

    Word and stem occurrences are counted over all labelled documents. Within a document, a word
    counts once, and a stem counts once per distinct word that starts with it, up to
    ``CUES_PER_DOCUMENT``. A word or stem is a cue if at least ``min_precision`` of its occurrences
    are in toxic documents and the association is significant after correcting for multiple
    testing. The top ``max_cues`` are filtered to drop those explained by stronger cues. The rest
    are tagged wherever they occur, including in non-toxic documents.

    Rows with a null label are dropped, and the rest are deduplicated. No spans are produced unless
    both classes are present.
    """
    docs_df = labelled_df.where(F.isnotnull(label_col)).select(
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
        (F.col(label_col).cast("int") == 1).alias("toxic"),
    )
    docs_df = _deduplicate_rows(docs_df)
    cues = _filter_top_cues(
        docs_df, pd.Index(_select_cues(docs_df, min_precision, max_cues))
    )

    def find_cue_spans(texts: Texts) -> pa.Array:
        tokens = Tokens(texts)
        return tokens.spans(_rank_tokens(tokens, cues) < len(cues))

    return docs_df.withColumn("spans", map_texts(find_cue_spans, "text", SPANS_TYPE))


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate and materialize rows for reuse, shuffling only the candidate duplicates.

    A row is a candidate if its hash falls in the same bucket as a duplicated hash. The bucket
    count is fixed, so the bucket list can be broadcast regardless of input size.
    """
    hashed_df = materialize_and_release_shuffles(
        rows.withColumn("hash", F.xxhash64(*rows.columns))
    )
    bucket = F.pmod("hash", F.lit(_HASH_BUCKETS))
    duplicate_hashes_df = hashed_df.groupBy("hash").count().where("count > 1")
    buckets_df = F.broadcast(
        pin(duplicate_hashes_df.select(bucket.alias("bucket")).distinct())
    )
    unique_df, candidates_df = (
        hashed_df.join(buckets_df, bucket == F.col("bucket"), join_type).drop("hash")
        for join_type in ("left_anti", "left_semi")
    )
    return unique_df.coalesce(_choose_task_count(hashed_df)).union(
        materialize_and_release_shuffles(candidates_df.distinct())
    )


def _choose_task_count(materialized_df: DataFrame) -> int:
    """Choose a task count that coalesces partitions if all are small, e.g. with few labels."""
    sizes_df = materialized_df.groupBy(F.spark_partition_id()).agg(
        F.sum(F.octet_length("text")).alias("size")
    )
    partitions_per_task = max(
        1, _TASK_TEXT_BYTES // (sizes_df.agg(F.max("size")).first()[0] or 1)
    )
    parallelism = materialized_df.sparkSession.sparkContext.defaultParallelism
    return max(
        parallelism,
        math.ceil(materialized_df.rdd.getNumPartitions() / partitions_per_task),
    )


def _rank_tokens(tokens: Tokens, cues: pd.Index) -> np.ndarray:
    """Return each token's best cue rank across its forms, or ``len(cues)`` if none match."""
    ranks = cues.get_indexer(tokens.forms.ravel()) % (len(cues) + 1)
    return ranks.reshape(tokens.forms.shape).min(axis=0)[tokens.codes]


def _filter_top_cues(rows: DataFrame, cues: pd.Index) -> pd.Index:
    """Keep the cues that still predict toxicity when they match a document's top-ranked tokens.

    Near-duplicates of a toxic document make all its rare words look like cues. The truly toxic
    words outrank them there, so they only rank highest in other, mostly non-toxic, documents.
    """

    def get_top_cue_ranks(texts: Texts) -> pa.Array:
        tokens = Tokens(texts)
        ranks = _rank_tokens(tokens, cues)
        doc_indices = tokens.owners[ranks < len(cues)]
        ranks = ranks[ranks < len(cues)]
        match_counts = np.bincount(doc_indices, minlength=len(texts))
        top_counts = np.minimum(match_counts, CUES_PER_DOCUMENT)
        top_indices = np.lexsort((ranks, doc_indices))[
            ragged.ranges(ragged.sizes_to_offsets(match_counts)[:-1], top_counts)
        ]
        return ragged.to_lists(ranks[top_indices], ragged.sizes_to_offsets(top_counts))

    top_cues_df = rows.withColumn(
        "rank", F.explode(map_texts(get_top_cue_ranks, "text", "array<long>"))
    )
    precision_df = top_cues_df.groupBy("rank").agg(
        F.avg(F.col("toxic").cast("int")).alias("share")
    )
    confirmed_df = precision_df.where(F.col("share") >= MIN_TOP_CUE_PRECISION)
    return cues[np.sort(confirmed_df.toArrow()["rank"].to_numpy())]


def _select_cues(rows: DataFrame, min_precision: float, max_cues: int) -> np.ndarray:
    """Return the hashes of words and stems associated with toxic documents, strongest first."""
    toxic_count = F.col("toxic")
    total_count = F.col("uses")
    counts_df = materialize_and_release_shuffles(
        _count_word_forms(rows).where(total_count > 2)
    )
    toxic_sum, total_sum, num_tested = counts_df.agg(
        F.sum(toxic_count), F.sum(total_count), F.count("*")
    ).first()
    if not toxic_sum or toxic_sum == total_sum:
        return np.zeros(0, np.uint64)

    # Score each cue by the log-likelihood ratio (LLR) of its toxic rate against the base rate.
    base_rate = toxic_sum / total_sum
    non_toxic_count = total_count - toxic_count
    llr = toxic_count * F.log(toxic_count / total_count / base_rate) + F.zeroifnull(
        non_toxic_count * F.log(non_toxic_count / total_count / (1 - base_rate))
    )
    cues_df = counts_df.where(
        (toxic_count > CUES_PER_DOCUMENT)
        & (toxic_count >= max(min_precision, base_rate) * total_count)
    )
    cues_df = cues_df.where(llr > math.log(num_tested + 1)).orderBy(llr.desc(), "cue")
    return cues_df.limit(max_cues).toArrow()["cue"].to_numpy().view(np.uint64)


def _count_word_forms(rows: DataFrame) -> DataFrame:
    """Count total (``uses``) and ``toxic`` occurrences per word or stem hash (``cue``).

    Only words are aggregated across documents. Stem counts are derived from the word totals, minus
    any excess over the per-document cap, so their cost scales with the vocabulary size.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "uses")]
    partial_counts_df = rows.mapInArrow(
        _count_partition_occurrences, "word binary, cue long, toxic long, uses long"
    )
    totals_df = materialize_and_release_shuffles(
        partial_counts_df.groupBy("word", "cue").agg(*sum_exprs)
    )
    words_df = totals_df.where(F.isnotnull("word"))
    corrections_df = totals_df.where(F.isnull("word"))
    hashed_words_df = words_df.withColumn(
        "cue", F.coalesce("cue", map_texts(_hash_words, "word", "long"))
    )
    stems_df = words_df.withColumn(
        "cue", F.explode(map_texts(_hash_stems, "word", "array<long>"))
    )
    return hashed_words_df.drop("word").unionByName(
        stems_df.unionByName(corrections_df).groupBy("cue").agg(*sum_exprs)
    )


def _hash_words(words: Texts) -> pa.Array:
    return pa.array(
        hash_slices(words.data, words.bounds[:-1], words.bounds[1:]).view(np.int64)
    )


def _hash_stems(words: Texts) -> pa.Array:
    stem_hashes = hash_prefixes(
        words.data, words.bounds[:-1], words.bounds[1:], STEM_BYTES
    )
    offsets = len(STEM_BYTES) * np.arange(len(words) + 1)
    return ragged.to_lists(np.column_stack(stem_hashes).ravel().view(np.int64), offsets)


def _count_partition_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, plus negative corrections (null ``word``) for capped stems."""
    pending_counts: list[pa.RecordBatch] = []
    for batch in batches:
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        for row_slice, texts in Texts.of(batch["text"]).chunks(2**20):
            pending_counts += _count_batch_occurrences(Tokens(texts), labels[row_slice])
            if sum(counts.nbytes for counts in pending_counts) > _MAX_PENDING_BYTES:
                yield _merge_counts(pending_counts)
                pending_counts = []
    if pending_counts:
        yield _merge_counts(pending_counts)


def _count_batch_occurrences(
    tokens: Tokens, is_toxic: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield counts for one batch, packing each (document, word or stem) pair into a 64-bit key."""
    word_keys = np.sort(tokens.owners << 32 | tokens.codes)
    word_keys = word_keys[ragged.find_run_offsets(word_keys)[:-1]]
    word_codes = word_keys & _LOW_32_BITS_MASK
    hashes = tokens.forms.view(np.int64)
    spellings = tokens.spellings(_LONG_WORD_BYTES).to_arrow()
    yield _totals(
        spellings,
        hashes[0],
        word_codes,
        is_toxic[word_keys >> 32],
        np.ones(len(word_keys)),
    )

    stem_hashes = hashes[1:]
    stem_codes, first_indices = ragged.factorize(stem_hashes.ravel())
    stem_keys = np.sort(
        (
            word_keys & ~_LOW_32_BITS_MASK
            | stem_codes.reshape(stem_hashes.shape)[:, word_codes]
        ).ravel()
    )
    # A sorted key equal to the one CUES_PER_DOCUMENT positions back exceeds the per-document cap.
    excess_keys = stem_keys[CUES_PER_DOCUMENT:][
        stem_keys[CUES_PER_DOCUMENT:] == stem_keys[:-CUES_PER_DOCUMENT]
    ]
    cues, stem_codes = np.unique(
        stem_hashes.ravel()[first_indices[excess_keys & _LOW_32_BITS_MASK]],
        return_inverse=True,
    )
    corrections = np.full(len(excess_keys), -1)
    null_words = pa.nulls(len(cues), pa.binary())
    yield _totals(
        null_words,
        cues,
        stem_codes,
        corrections * is_toxic[excess_keys >> 32],
        corrections,
    )


def _merge_counts(counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge counts into one row per word or stem, omitting hashes recomputable from the word."""
    words, *columns = pa.Table.from_batches(counts)
    cues, toxic_counts, total_counts = (column.to_numpy() for column in columns)
    group_ids, first_indices = ragged.factorize(cues)
    words = words.take(first_indices).combine_chunks()
    sizes = Texts.of(words).sizes
    cues = pa.array(cues[first_indices], mask=(sizes > 0) & (sizes < _LONG_WORD_BYTES))
    totals = _totals(words, cues, group_ids, toxic_counts, total_counts)
    # Sort to improve shuffle compression, which is best when adjacent rows differ only in the word.
    return totals.take(np.lexsort((sizes, totals["toxic"], totals["uses"])))


def _totals(
    words: pa.Array,
    cues: np.ndarray | pa.Array,
    group_ids: np.ndarray,
    *counts: np.ndarray,
) -> pa.RecordBatch:
    totals = [
        np.bincount(group_ids, weights, len(cues)).astype(np.int64)
        for weights in counts
    ]
    return pa.record_batch([words, cues, *totals], ["word", "cue", "toxic", "uses"])
