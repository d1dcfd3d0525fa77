"""Versioned Parquet tables with exactly-once incremental loads.

A load writes new version folders and then commits by adding its ID to the ``loads`` table. Readers
only see committed versions. A replayed load is therefore detected and skipped, and partial output
from an interrupted load stays invisible until the next load overwrites it. Concurrent writers are
not supported.

Compaction is tiered: every eighth load merges the previous seven, every 64th the previous 63, and
so on. Both the number of folders per read and the number of times a row is rewritten grow
logarithmically with the number of loads.
"""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small, null_safe_join
from tillroll.operators.ordering import filter_ranges_containing_keys
from tillroll.operators.results import create_local_table
from tillroll.sources.publish import write_table
from tillroll.sources.tables import path_exists
from tillroll.workspace import pin

MERGE_FAN_IN = 8


class TableSpec(NamedTuple):
    """A stored table's folder name, DDL schema and primary key columns.

    ``by_key_range`` range-partitions the files by key, so that lookups can skip irrelevant files.
    """

    name: str
    schema: str
    keys: Sequence[str]
    by_key_range: bool = False


_LOADS = TableSpec("loads", "load_id string", ["load_id"])
_KEY_RANGES_PATH = "_key_ranges/files"


class VersionedTableStore:
    """The tables under one folder, as of the latest committed load when the store was opened."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._next = self._count_loads()

    @property
    def is_empty(self) -> bool:
        """Whether no load has been committed yet."""
        return self._next == 0

    def has_load(self, load_id: str) -> bool:
        """Return whether a load with this ID has been committed."""
        loads = self._read(
            _LOADS, self._paths(_LOADS, _get_active_versions(self._next))
        )
        return not loads.filter(F.col("load_id") == load_id).isEmpty()

    def current_rows(
        self, table: TableSpec, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key.

        ``among`` is a checkpointed DataFrame of one or more leading key columns. It filters a
        ``by_key_range`` table to those keys and prunes the scan to files that may contain them.
        """
        versions = _get_active_versions(self._next)
        paths = self._paths(table, versions)
        if among is None:
            rows = self._read(table, paths)
        else:
            rows = self._read(table, paths and self._files_holding(table, paths, among))
            rows = null_safe_join(
                rows, broadcast_if_small(among), among.columns, "left_semi"
            )
        return (_get_latest_records(rows, table) if len(versions) > 1 else rows).drop(
            "_version"
        )

    def upsert(self, table: TableSpec, updates: DataFrame) -> DataFrame:
        """Write and return the pending load's rows, which replace rows with matching keys."""
        rows = updates.withColumn("_version", F.lit(self._next).cast("bigint"))
        if table.by_key_range:
            # Checkpoint first, because range partitioning reads its input twice.
            rows = pin(rows)
        if versions_to_compact := set(_get_active_versions(self._next)) - set(
            _get_active_versions(self._next + 1)
        ):
            rows = _get_latest_records(
                rows.unionByName(
                    self._read(table, self._paths(table, versions_to_compact))
                ),
                table,
            )
        if table.by_key_range:
            rows = rows.repartitionByRange(*table.keys).sortWithinPartitions(
                *table.keys
            )
        elif table is _LOADS:
            # Write a single file so that the commit is atomic.
            rows = rows.coalesce(1)

        written = write_table(
            rows, self._folder, _get_partition_path(table, self._next)
        )
        if table.by_key_range:
            key = F.struct(*table.keys)
            by_file = written.groupBy(
                F.lit(self._next).alias("folder"), "_metadata.file_name"
            )
            key_ranges = by_file.agg(F.min(key).alias("low"), F.max(key).alias("high"))
            write_table(
                key_ranges,
                self._folder,
                f"{_get_partition_path(table, self._next)}/{_KEY_RANGES_PATH}",
            )
        return written.filter(F.col("_version") == self._next).drop("_version")

    def record(self, load_id: str) -> None:
        """Commit the pending load, making all of its writes visible atomically."""
        self.upsert(
            _LOADS,
            create_local_table(self._spark, [{"load_id": load_id}], _LOADS.schema),
        )
        self._next += 1

    def superseded(self, table: TableSpec) -> list[str]:
        """List folders superseded by compaction. They can be deleted once no reader uses them."""
        versions = sorted(
            set(range(self._next)) - set(_get_active_versions(self._next))
        )
        return [
            path
            for path in self._paths(table, versions)
            if path_exists(self._spark, path)
        ]

    def _count_loads(self) -> int:
        """Count committed loads by binary search. Only the last log folder can be incomplete."""

        def is_missing(version: int) -> bool:
            return not path_exists(self._spark, *self._paths(_LOADS, [version]))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        count = bisect_left(range(upper_bound), True, key=is_missing)
        last_is_incomplete = (
            count > 0 and self._read(_LOADS, self._paths(_LOADS, [count - 1])).isEmpty()
        )
        return count - last_is_incomplete

    def _files_holding(
        self, table: TableSpec, paths: Sequence[str], keys: DataFrame
    ) -> list[str]:
        key_ranges = self._spark.read.parquet(
            *[f"{path}/{_KEY_RANGES_PATH}" for path in paths]
        )
        files = filter_ranges_containing_keys(key_ranges, keys).collect()
        return [
            f"{self._folder}/{_get_partition_path(table, file.folder)}/{file.file_name}"
            for file in files
        ]

    def _paths(self, table: TableSpec, versions: Iterable[int]) -> list[str]:
        return [
            f"{self._folder}/{_get_partition_path(table, version)}"
            for version in versions
        ]

    def _read(self, table: TableSpec, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(f"{table.schema}, _version bigint").parquet(
            *paths
        )


def _get_active_versions(load_count: int) -> list[int]:
    """Return the versions that cover the first ``load_count`` loads after compaction."""
    versions, loads_per_version = [], 1
    while load_count:
        if load_count % (loads_per_version * MERGE_FAN_IN):
            versions.append(load_count - 1)
            load_count -= loads_per_version
        else:
            loads_per_version *= MERGE_FAN_IN
    return versions


def _get_latest_records(rows: DataFrame, table: TableSpec) -> DataFrame:
    version_window = Window.partitionBy(*table.keys).orderBy(F.desc("_version"))
    return (
        rows.withColumn("_age", F.row_number().over(version_window))
        .filter("_age = 1")
        .drop("_age")
    )


def _get_partition_path(table: TableSpec, version: int) -> str:
    return f"{table.name}/version={version}"
