"""Helpers for building inputs and comparing tables."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.sources.tables import SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}

# Disable partition coalescing and broadcasts so small inputs exercise the large-data code paths.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.tillroll.broadcastLimitBytes": "0",
}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written while ``action`` runs. Requires a local-mode session."""
    jvm_context = spark._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    baseline_bytes = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - baseline_bytes


def write_input(
    data_dir: Path, table: str, rows: Sequence[Mapping], part: int = 0
) -> str:
    """Write the rows as a Parquet part file of an input table and return the data directory."""
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))
    pq.write_table(arrow_table, path / f"part-{part}.parquet")
    return str(data_dir)


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over ``data_dir`` and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        schema_rows = connection.execute(f"DESCRIBE {sql}").fetchall()
        columns = [
            (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in schema_rows
        ]
        return columns, connection.execute(sql).fetchall()


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query and return the result as a pandas DataFrame."""
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query."""
    columns, rows = run_sql(data_dir, sql)
    assert result_df.dtypes == columns
    assert_same_rows(result_df, rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(row, expected_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"{row} is not {expected_row}"


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 100)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that compares floats last, since their trailing digits may differ."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [round(value, 6) for value in row if isinstance(value, float)]
    return non_floats, [value is None for value in row], floats
