"""Repartitioning to parallelize compute-heavy work across the cluster."""

from pyspark.sql import DataFrame


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan or a pinned DataFrame if it has fewer partitions than there are cores.

    Spark sizes partitions by bytes, which leaves cores idle on small, compute-heavy inputs.
    Large inputs already have enough partitions and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
