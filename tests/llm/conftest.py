"""Fixtures for the corpus tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import EDGE_CASE_ROWS, write_corpus
from tests.support import LARGE_DATA_CONF, settings
from tillroll.llm.queries import TOKENIZER_FILE
from tillroll.llm.sharding import SHARD_BYTES_SETTING


@pytest.fixture
def crowded(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasts and shrink shards so a few dozen duplicates trigger skew handling."""
    with settings(spark, {**LARGE_DATA_CONF, SHARD_BYTES_SETTING: "2048"}):
        yield


@pytest.fixture(params=["roomy", "crowded"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test with default settings, then with settings that simulate large, skewed input."""
    if request.param == "crowded":
        request.getfixturevalue("crowded")


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    """Return the path to the production tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus whose tables contain nulls, blank strings and duplicates."""
    languages = [None, "en", "fr"]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (*row, languages[i % 3], None, None) for i, row in enumerate(EDGE_CASE_ROWS)
        ],
        labels=[(None, 1, 1), (901, None, None), (905, 1, 0), (905, 0, 1), (907, 0, 0)],
        pages=[
            (None, None, None),
            (1, "", ""),
            (1, "", ""),
            (2, "u", "<nav><p><<&#x;</b"),
        ],
        benchmark=[
            (None, None),
            (1, ""),
            (2, "Word 7, word 8"),
            (10, "word 9"),
            (10, "word 9"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus in which every table is empty."""
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
