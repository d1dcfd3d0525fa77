"""Shared storage for intermediate results that must survive executor loss."""

import posixpath
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Without the setting, a session on one machine uses its warehouse folder. A cluster must name a
    folder, because its executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and posixpath.normpath(urlparse(configured_dir).path) not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder all executors share."
            )
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return ``output_folder`` if given, otherwise a unique path under the shared folder."""
    return output_folder or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, so that all later actions see the same rows."""
    get_shared_folder(df.sparkSession)
    checkpointed = df.checkpoint()
    # Checkpointing loses partitioning metadata. For a single-partition result, coalesce(1) restores
    # it without moving data, which lets downstream aggregations avoid a shuffle.
    return (
        checkpointed.coalesce(1)
        if checkpointed.rdd.getNumPartitions() == 1
        else checkpointed
    )
