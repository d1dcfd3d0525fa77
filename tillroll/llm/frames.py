"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small
from tillroll.session import setting_unless_chosen
from tillroll.workspace import pin

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with ``pin`` and let Spark clean up upstream shuffle files immediately."""
    with setting_unless_chosen(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return pin(df.select("*"))


def text_or_empty(text_col: str) -> Column:
    """Cast the text column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def select_versioned_documents(
    documents: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Select ``id``, ``text`` and a ``version`` hash that distinguishes texts with the same id."""
    text = text_or_empty(text_col)
    return documents.select(
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of that name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Mapping[str, Column], how: str
) -> DataFrame:
    """Semi- or anti-join ``df`` to the materialized ``keys_df`` using null-safe equality.

    ``keys`` maps the join key columns of ``keys_df`` to expressions on ``df``. If ``keys_df`` is
    small enough to broadcast, ``df`` is not shuffled.
    """
    aliases = {key: temp_column_name() for key in keys}
    lookup_df = broadcast_if_small(
        keys_df.select([F.col(key).alias(aliases[key]) for key in keys])
    )
    return df.join(
        lookup_df, [keys[key].eqNullSafe(F.col(aliases[key])) for key in keys], how
    )


def with_label(
    df: DataFrame, labels: DataFrame, id_col: str, label_col: str
) -> DataFrame:
    """Inner-join ``df`` to the 0/1 labels in ``labels``. Conflicting labels resolve to 1."""
    valid_df = labels.filter(F.col(label_col).cast("int").isin(0, 1))
    deduped_df = valid_df.groupBy(id_col).agg(
        F.max(F.col(label_col).cast("int")).alias(label_col)
    )
    return df.drop(label_col).join(broadcast_if_small(pin(deduped_df)), id_col)


def balanced_sample(
    df: DataFrame, class_col: str, hash_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows, roughly balanced by class. Rare classes are kept in full.

    Sampling is based on a hash of ``hash_cols``, so it is independent of partitioning.
    The sample is deduplicated on these columns and the class.
    """
    class_counts = pin(df.groupBy(class_col).count())
    quota = max_rows / max(class_counts.count(), 1)
    sample_key = F.pmod(F.xxhash64(*hash_cols), F.lit(2**52)) / 2**52 * F.col("count")
    sampled_df = df.join(broadcast_if_small(class_counts), class_col).filter(
        sample_key < quota
    )
    deduped_df = sampled_df.dropDuplicates([class_col, *hash_cols])
    return deduped_df.orderBy(sample_key, class_col).limit(max_rows).drop("count")
