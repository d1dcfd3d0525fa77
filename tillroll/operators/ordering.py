"""Row numbers, running sums, lag and lead over a global sort order.

A window without a partition key moves every row into one task. These operators range-partition
the data instead, compute within each partition, and broadcast one summary row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.results import union_by_name
from tillroll.workspace import pin

PARTITION_ID = "_slice"
_POSITION = "_position"

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in ``place``. Only those rows enter the window."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def rank_all(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a 1-based global row number as the ``place`` column."""
    window = GlobalWindow(df, order_by)
    return window.rows.select(
        *df.columns, window.row_number().cast("int").alias("place")
    )


def filter_ranges_containing_keys(
    ranges_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Return the ranges that contain at least one key, without their ``low`` and ``high`` columns.

    ``low`` and ``high`` are inclusive bounds, given as structs that begin with the columns of
    ``keys_df``. Keys and bounds are sorted together; a range contains a key if more keys precede
    its upper bound than its lower bound.
    """
    output_columns = ranges_df.drop("low", "high").columns

    def select_bound(bound: str, side: int) -> DataFrame:
        key = F.struct(*[F.col(bound)[name].alias(name) for name in keys_df.columns])
        return ranges_df.select(
            *output_columns, key.alias("_key"), F.lit(side).alias("_side")
        )

    distinct_keys_df = keys_df.distinct().select(
        F.struct("*").alias("_key"), F.lit(0).alias("_side")
    )
    events_df = union_by_name(
        select_bound("low", -1),
        distinct_keys_df.withColumn("_hit", F.lit(1)),
        select_bound("high", 1),
    )
    window = GlobalWindow(events_df, ["_key", "_side"], carry=["_hit"])
    bounds_df = window.rows.withColumn("_passed", window.running_sum("_hit")).filter(
        "_side != 0"
    )
    key_counts_df = bounds_df.groupBy(*output_columns).agg(
        F.sum(F.col("_side") * F.col("_passed")).alias("_held")
    )
    return key_counts_df.filter("_held > 0").drop("_held")


def range_partition(
    df: DataFrame, order_by: SortOrder, sort: bool = False
) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` and add the ``PARTITION_ID`` column.

    There are at most ``spark.sql.shuffle.partitions`` partitions. Spark samples the data to choose
    their boundaries, so the result is pinned to keep a recomputation from changing them. With
    ``sort``, rows are also sorted and given consecutive positions within their partition.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        PARTITION_ID, F.spark_partition_id()
    )
    if sort:
        partitioned_df = partitioned_df.sortWithinPartitions(*order_by)
        partitioned_df = partitioned_df.withColumn(
            _POSITION, F.monotonically_increasing_id()
        )
    return pin(partitioned_df)


class GlobalWindow:
    """Window functions over an entire DataFrame. Select the returned columns from ``rows``.

    ``order_by`` should have no ties. ``carry`` lists the numeric columns used with ``running_sum``,
    ``lag`` or ``lead``, which need values from other partitions.
    """

    def __init__(
        self, df: DataFrame, order_by: SortOrder, carry: Sequence[str] = ()
    ) -> None:
        partitioned_df = range_partition(df, order_by, sort=True)
        self.rows = partitioned_df.join(
            F.broadcast(_compute_partition_boundaries(partitioned_df, carry)),
            PARTITION_ID,
        )
        self._slice = Window.partitionBy(PARTITION_ID).orderBy(_POSITION)

    def row_number(self) -> Column:
        """Return the 1-based global row number."""
        return F.col("_rows_before") + F.col(_POSITION) - F.col("_first") + 1

    def running_sum(self, column: str) -> Column:
        """Return the cumulative sum through the current row, or 0 if all those values are null."""
        cumulative_window = self._slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.col(f"_sum_before_{column}") + F.zeroifnull(
            F.sum(column).over(cumulative_window)
        )

    def lag(self, column: str) -> Column:
        """Return the column's value in the previous row."""
        local_lag = F.lag(column).over(self._slice)
        is_partition_start = F.col(_POSITION) == F.col("_first")
        return F.when(is_partition_start, F.col(f"_before_{column}")).otherwise(
            local_lag
        )

    def lead(self, column: str) -> Column:
        """Return the column's value in the next row."""
        local_lead = F.lead(column).over(self._slice)
        is_partition_end = F.col(_POSITION) == F.col("_last")
        return F.when(is_partition_end, F.col(f"_after_{column}")).otherwise(local_lead)


def _compute_partition_boundaries(
    partitioned_df: DataFrame, carry: Sequence[str]
) -> DataFrame:
    """Return one row of offsets and boundary values per partition, regardless of data size."""
    partition_window = Window.orderBy(PARTITION_ID)
    preceding_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    aggregates = [
        F.min(_POSITION).alias("_first"),
        F.max(_POSITION).alias("_last"),
        F.zeroifnull(F.sum(F.count("*")).over(preceding_window)).alias("_rows_before"),
    ]
    for column in carry:
        aggregates += [
            F.zeroifnull(F.sum(F.sum(column)).over(preceding_window)).alias(
                f"_sum_before_{column}"
            ),
            F.lag(F.max_by(column, _POSITION))
            .over(partition_window)
            .alias(f"_before_{column}"),
            F.lead(F.min_by(column, _POSITION))
            .over(partition_window)
            .alias(f"_after_{column}"),
        ]
    return partitioned_df.groupBy(PARTITION_ID).agg(*aggregates)
