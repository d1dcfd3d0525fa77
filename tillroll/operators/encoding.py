"""Label encoding and one-hot encoding for categorical string columns."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import indicator
from tillroll.operators.joins import join_skewed_lookup
from tillroll.operators.ordering import GlobalWindow, top_k

MAX_INLINE_VALUES = 256


def top_k_by_frequency(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent non-null values with ``frequency`` and rank (``place``)."""
    non_null_df = df.filter(F.col(column).isNotNull())
    counts_df = non_null_df.groupBy(column).agg(F.count("*").alias("frequency"))
    return top_k(counts_df, [F.desc("frequency"), column], k)


def label_encode(
    df: DataFrame, column: str, row_key: str, vocabulary_df: DataFrame | None = None
) -> DataFrame:
    """Add ``<column>_code``: the number of distinct vocabulary values below the row's value.

    Strings sort by code point, with nulls last. The vocabulary defaults to the column's own values,
    giving consecutive codes from 0. With a custom vocabulary, an unseen value gets the code of the
    next value in sort order.

    Up to ``MAX_INLINE_VALUES`` values use an inline lookup expression. Larger sets are ranked by a
    distributed sort and joined back. ``df`` is read more than once, so materialize it with ``pin``
    if it is expensive to compute.
    """
    code_col = f"{column}_code"
    values_df = df.select(column, F.lit(int(vocabulary_df is None)).alias("known"))
    if vocabulary_df is not None:
        values_df = values_df.unionByName(
            vocabulary_df.select(column, F.lit(1).alias("known"))
        )
    distinct_df = values_df.groupBy(column).agg(F.max("known").alias("known"))

    head_rows = (
        distinct_df.filter(F.col(column).isNotNull())
        .orderBy(column)
        .take(MAX_INLINE_VALUES + 1)
    )
    if len(head_rows) <= MAX_INLINE_VALUES:
        codes = list(accumulate((row.known for row in head_rows), initial=0))
        position = category_index(column, [row[column] for row in head_rows])
        return df.withColumn(
            code_col, F.coalesce(F.get(F.lit(codes), position), F.lit(codes[-1]))
        )

    window = GlobalWindow(distinct_df, [F.asc_nulls_last(column)], carry=["known"])
    code_expr = (
        (window.running_sum("known") - F.col("known")).cast("int").alias(code_col)
    )
    return join_skewed_lookup(
        df, window.rows.select(column, code_expr), column, spread_by=row_key
    )


def category_index(column: str, categories: Sequence[str]) -> Column:
    """Return the value's zero-based index in a short list of categories, or -1 if not found."""
    category_array = F.lit(list(categories)).cast("array<string>")
    return (F.array_position(category_array, F.col(column)) - 1).cast("int")


def one_hot_encode(code_col: str, size: int, prefix: str) -> dict[str, Column]:
    """Build indicator columns ``<prefix>_0`` to ``<prefix>_<size - 1>``. No category is dropped."""
    return {
        f"{prefix}_{index}": indicator(F.col(code_col) == index)
        for index in range(size)
    }
