"""Helpers for building result tables from aggregates and labelled DataFrames."""

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small single-partition DataFrame. Missing fields, NaN and infinities become null.

    Converting via Arrow yields a local relation, which is read without starting Python workers.
    """
    schema = StructType.fromDDL(ddl)
    cleaned_rows = [
        {name: _finite_or_none(value) for name, value in row.items()} for row in rows
    ]
    arrow_table = pa.Table.from_pylist(cleaned_rows, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames by column name, prepending each one's mapping key as ``label_column``."""
    return union_by_name(
        *[df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()]
    )


def aggregate_rows(df: DataFrame, rows: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Compute multiple rows of named aggregates and constants in a single pass over ``df``."""
    structs = [
        F.struct(*[value.alias(name) for name, value in row.items()]) for row in rows
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def divide_or_nan(numerator: float, denominator: float) -> float:
    """Return the quotient, or NaN (null in a result table) if the denominator is zero."""
    return numerator / denominator if denominator else math.nan


def _finite_or_none(value: Any) -> Any:
    return None if isinstance(value, float) and not math.isfinite(value) else value
