"""Queries that run each corpus operator with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_contamination
from tillroll.llm.exact_dedup import find_exact_duplicates
from tillroll.llm.frames import with_label
from tillroll.llm.html_extraction import MainTextExtractor
from tillroll.llm.jaccard_join import near_duplicate_groups
from tillroll.llm.language_id import LanguageModel
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import QualityModel, document_statistics
from tillroll.llm.substring_dedup import remove_repeated_words
from tillroll.llm.suffix_array_dedup import remove_repeated_bytes
from tillroll.llm.toxic_cues import spans_from_document_labels
from tillroll.llm.toxicity import ToxicityTagger
from tillroll.operators.partitioning import ensure_min_partitions
from tillroll.workspace import pin

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
BENCHMARK_WINDOW_WORDS = 10
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 2048


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, choosing the largest id to keep."""
    groups_df = find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), keep="largest"
    )
    return groups_df.withColumn("text_sha256", F.lower(F.hex("sha256"))).drop("sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of high quality. A third are held out from training."""
    held_out = _is_held_out(folds=3, fold=1)
    statistics = document_statistics("text").alias("statistics")
    statistics_df = pin(_read_documents(spark, data_dir).select("doc_id", statistics))
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = QualityModel.fit(with_label(statistics_df, labels_df, "doc_id", "quality"))
    return _build_predictions(
        statistics_df, held_out, model.score("statistics"), QUALITY_THRESHOLD
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a connected component at 0.9 Jaccard similarity on 3-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, shingle_words=3, threshold=0.9)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, training on the pages that mark up their main content."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    text = MainTextExtractor.fit(pages_df).extract("html").alias("text")
    extracted_df = ensure_min_partitions(pages_df).select("page_id", "url", text)
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document span and token checksum of each training sequence."""
    return pack_training_sequences(_read_documents(spark, data_dir)).drop("token_ids")


def pack_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the production tokenizer, loaded from ``$TOKENIZER_DIR`` by default."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    sequences_df = pack_documents(
        documents, path, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH, by_word=True
    )
    return sequences_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "token_ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of toxic words. A quarter are held out from training."""
    score = train_toxicity_tagger(spark, data_dir).tag("text", TOXICITY_THRESHOLD).score
    return _build_predictions(
        _read_documents(spark, data_dir),
        _is_toxicity_held_out(),
        score,
        TOXICITY_THRESHOLD,
    )


def train_toxicity_tagger(spark: SparkSession, data_dir: str) -> ToxicityTagger:
    """Train a tagger on the labelled documents in ``data_dir``, excluding the held-out fold."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_toxicity_held_out()
    )
    labelled_df = with_label(documents, labels_df, "doc_id", "toxic")
    return ToxicityTagger.fit(
        spans_from_document_labels(labelled_df), label_col="toxic"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language. A third are held out from training."""
    held_out = _is_held_out(folds=3, fold=1)
    model = LanguageModel.fit(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions_df = _read_documents(spark, data_dir).select(
        "doc_id", model.identify("text").alias("found")
    )
    language = F.col("found.language").alias("lang_pred")
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), language, "found.score"
    )


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing spans of 13+ words found in an earlier document."""
    deduped_df = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents"), min_words=13
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", _count_removed_units(), digest)


def repeated_byte_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing spans of 50+ bytes found in an earlier document."""
    deduped_df = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    )
    span_count = F.size("removed").cast("long").alias("n_spans")
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return deduped_df.select(
        "doc_id", "n_bytes", _count_removed_units(), span_count, digest
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    overlap_df = find_contamination(
        _read_documents(spark, data_dir), benchmark_df, BENCHMARK_WINDOW_WORDS
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out(folds: int, fold: int) -> Column:
    """Check whether the CRC32 of the id string maps to ``fold``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _is_toxicity_held_out() -> Column:
    return _is_held_out(folds=4, fold=2)


def _build_predictions(
    df: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = df.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _count_removed_units() -> Column:
    zero = F.lit(0).cast("long")
    total = F.aggregate("removed", zero, lambda acc, span: acc + span.end - span.start)
    return total.alias("n_removed")
