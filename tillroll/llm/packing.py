"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into sequences of the maximum length, and the remainder into one sequence
per set bit of its length. Sequences of equal length form a bucket from which batches are sampled.
Sequences never cross document boundaries and are never padded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import ragged
from tillroll.llm.encoder import Encoder
from tillroll.llm.frames import select_versioned_documents
from tillroll.llm.texts import Texts

_CHUNK_BYTES = 2**21
_SEQUENCE_SCHEMA = "id long, start long, length long, doc_tokens long, token_ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_length: int = 2048,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into training sequences, one row per sequence.

    Each row has the document id, ``start`` (token offset in the document), ``length`` (its bucket),
    ``doc_tokens``, ``token_ids`` as little-endian unsigned 32-bit integers, and ``sequence_id``.

    ``eos_token_id`` is appended to each document's tokens. Set ``by_word`` if the tokenizer drops
    whitespace and never uses context across it, or between a letter and following punctuation.
    Each distinct word is then tokenized once per worker.

    No shuffle is needed. Each task sorts its sequences by bucket and numbers them, so sequence ids
    are unique and deterministic for the same input partitions, but not consecutive.

    A null or empty text yields only the EOS token, and long texts are never truncated. Duplicate
    rows and rows with null ids are packed like any other. Extra columns are ignored, and empty
    input produces empty output.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    # Workers reuse their copy of a broadcast across tasks, so the word cache persists too.
    sc = documents.sparkSession.sparkContext
    encoder_state = sc.broadcast((Tokenizer.from_file(tokenizer_file), {}))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*encoder_state.value)
        for batch in batches:
            for rows, texts in Texts.of(batch["text"]).chunks(_CHUNK_BYTES):
                tokens, offsets = (
                    encoder.by_word(texts) if by_word else encoder.by_text(texts)
                )
                tokens = np.insert(tokens, offsets[1:], eos_token_id)
                yield _pieces(
                    batch["id"][rows], tokens, np.diff(offsets) + 1, max_length
                )

    versioned_df = select_versioned_documents(documents, id_col, text_col)
    sequences_df = versioned_df.select(
        "id", F.make_valid_utf8("text").alias("text")
    ).mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    sorted_df = sequences_df.sortWithinPartitions(
        "length", "id", "start", "doc_tokens", "token_ids"
    )
    numbered_df = sorted_df.withColumn("sequence_id", F.monotonically_increasing_id())
    return numbered_df.withColumnRenamed("id", id_col)


def write_buckets(sequences_df: DataFrame, output_dir: str) -> None:
    """Write packed sequences to a new directory as Parquet, partitioned by length."""
    sequences_df.write.partitionBy("length").parquet(output_dir)


def _pieces(
    doc_ids: pa.Array, tokens: np.ndarray, counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    sequence_counts = counts[:, None] // bucket_lengths
    sequence_counts[:, 1:] &= 1
    lengths = np.repeat(np.tile(bucket_lengths, len(counts)), sequence_counts.ravel())
    doc_indices = ragged.sizes_to_parent_indices(sequence_counts.sum(axis=1))
    offsets = ragged.sizes_to_offsets(lengths)
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "start": offsets[:-1] - ragged.sizes_to_offsets(counts)[doc_indices],
            "length": lengths,
            "doc_tokens": counts[doc_indices],
            "token_ids": Texts(tokens.view(np.uint8), 4 * offsets).to_arrow(),
        }
    )
