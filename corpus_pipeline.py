"""From raw documents to packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
the labels and benchmark tables. All stages except the last only filter rows, preserving the
input schema and values. Every stage treats null text as an empty string, processes text of any
length without truncation, and returns an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import queries
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.session import build_session
from tillroll.workspace import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity tagger on the labels in ``sf_dir`` and drop each row whose text it flags."""
    tagger = queries.train_toxicity_tagger(spark, sf_dir)
    return tagger.drop_toxic(docs, queries.TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id, or one row if all ids are null."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Rows with a null id or no words are always retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop each row whose text has n-gram overlap with the benchmark in ``sf_dir``."""
    benchmark_df = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_df, queries.BENCHMARK_WINDOW_WORDS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into token sequences whose lengths are powers of two."""
    return queries.pack_training_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences.

    Each stage's output is written as Parquet to a new subdirectory of ``output_dir`` and read
    back as the next stage's input. If ``output_dir`` is omitted, a new directory under
    ``spark.checkpoint.dir`` is used.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        stage_fn(spark, docs, sf_dir).write.parquet(f"{output_root}/{stage_name}")
        docs = spark.read.parquet(f"{output_root}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output_dir", help="folder that gets one table per stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
