"""Write a job's result tables to its output folder."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillroll.workspace import resolve_output_folder

CONCURRENT_WRITES = 6

log = logging.getLogger(__name__)

TableSource = DataFrame | Callable[[], DataFrame]


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``folder/name`` with ``df`` and read it back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path, partitionBy=list(partition_by))
    log.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_tables(
    spark: SparkSession, output_dir: str | None, tables: Mapping[str, TableSource]
) -> dict[str, DataFrame]:
    """Write tables to one folder and return DataFrames that read the written files.

    ``output_dir`` is created if needed; if it is None, a new shared workspace folder is used.
    Writes run concurrently so that small reports do not leave the cluster idle. If building a
    table triggers Spark actions, pass it as a callable to run those concurrently too.
    """
    folder = resolve_output_folder(spark, output_dir)

    def build_and_write(name: str, source: TableSource) -> DataFrame:
        return write_table(
            source if isinstance(source, DataFrame) else source(), folder, name
        )

    write_jobs = {
        name: partial(build_and_write, name, source) for name, source in tables.items()
    }
    return run_concurrently(spark, write_jobs, CONCURRENT_WRITES)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], DataFrame]], max_workers: int
) -> dict[str, DataFrame]:
    """Run jobs on up to ``max_workers`` threads. A failure is raised only after all jobs finish."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
