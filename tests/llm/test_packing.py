"""Tests that sequence packing preserves each document's token IDs."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_document_rows
from tillroll.llm import packing
from tillroll.llm.encoder import Encoder
from tillroll.llm.packing import pack_documents, write_buckets
from tillroll.llm.texts import Texts

ROWS = [
    *EDGE_CASE_ROWS,
    (-1, "It's ΟΔΟΣ e \u0301 é İ a b\x1cc\x85d 12,5% x<|endoftext|>y <|startoftext|>"),
    (-2, " ".join(f"long{i}" for i in range(60_000))),
    (-3, "  \u3000"),
]


def expected_pieces(rows, tokenizer_file, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(token_ids):
            length = min(max_length, 2 ** ((len(token_ids) - start).bit_length() - 1))
            chunk = np.array(token_ids[start : start + length], "<u4")
            yield doc_id, start, length, len(token_ids), chunk.tobytes()
            start += length


@pytest.mark.parametrize(("by_word", "max_length"), [(True, 2048), (False, 64)])
def test_round_trip(spark, tiny_data, tokenizer_file, monkeypatch, by_word, max_length):
    monkeypatch.setattr("tillroll.llm.encoder.MAX_CACHED_WORDS", 100)
    monkeypatch.setattr(packing, "_CHUNK_BYTES", 20_000)
    rows = ROWS + read_document_rows(tiny_data)
    packed_rows = pack_documents(
        documents(spark, rows), tokenizer_file, 1, max_length, by_word
    ).collect()
    chunk_counts = Counter(tuple(row)[:5] for row in packed_rows)
    assert chunk_counts == Counter(expected_pieces(rows, tokenizer_file, max_length))
    assert len({row.sequence_id for row in packed_rows}) == len(packed_rows)


def test_per_word_tokenization_matches_full_text_tokenization(tokenizer_file):
    fragments = [
        *"aJIWsé'.,!|<>1 \t\n\x1c\x85\xa0",
        "'ll",
        "\u030c",
        "\u0307",
        "\u030a",
        "\u0338",
        "Σ",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = random.Random(0)
    encoder = Encoder(Tokenizer.from_file(tokenizer_file), {})
    for _ in range(1000):
        texts = Texts.of(
            pa.array(["".join(rng.choices(fragments, k=size)) for size in (12, 0, 3)])
        )
        for actual, expected in zip(encoder.by_word(texts), encoder.by_text(texts)):
            assert actual.tolist() == expected.tolist()


def test_supports_whitespace_preserving_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed_rows = (
        pack_documents(documents(spark, EDGE_CASE_ROWS), path, 1, 16)
        .drop("sequence_id")
        .collect()
    )
    assert Counter(map(tuple, packed_rows)) == Counter(
        expected_pieces(EDGE_CASE_ROWS, path, 16)
    )


def test_write_buckets_partitions_by_length(spark, tokenizer_file, tmp_path):
    sequences_df = pack_documents(
        documents(spark, [(1, "a " * 20)]), tokenizer_file, 1, max_length=8
    )
    write_buckets(sequences_df, str(tmp_path / "buckets"))
    partition_dirs = sorted(
        path.name for path in (tmp_path / "buckets").glob("length=*")
    )
    assert partition_dirs == ["length=1", "length=4", "length=8"]


def test_rejects_non_power_of_two_max_length(spark, tokenizer_file):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), tokenizer_file, 1, max_length=1000)
