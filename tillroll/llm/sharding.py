"""Assign rows to size-bounded shards, co-locating rows with the same ``home`` key if they fit."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small
from tillroll.workspace import pin

SHARD_BYTES_SETTING = "spark.tillroll.llm.shardBytes"

# Approximate minimum rows per part, so that splitting a key makes progress even with huge rows.
_MIN_PART_ROWS = 8


@dataclass(frozen=True)
class Sharding:
    """A skew-aware mapping from ``home`` keys to shards.

    Regular keys are hashed into ``shards`` shared shards. Skewed keys, listed in ``crowded``, are
    salted into parts that each get their own shard.
    """

    shards: int
    crowded: DataFrame | None

    @classmethod
    def measure(
        cls, df: DataFrame, row_bytes: Column, default_bytes: int
    ) -> "Sharding":
        """Plan shards from the size of each key, using the session's shard size or the default."""
        shard_bytes = _get_shard_bytes(df, default_bytes)
        capped_bytes = F.least(row_bytes, F.lit(shard_bytes // _MIN_PART_ROWS))
        key_sizes = pin(df.groupBy("home").agg(F.sum(capped_bytes).alias("weight")))
        total_bytes, max_bytes = (
            key_sizes.agg(F.sum("weight"), F.max("weight")).fillna(0).first()
        )
        if max_bytes <= shard_bytes:
            return cls(total_bytes // shard_bytes + 1, None)
        num_parts = F.ceil(F.col("weight") / shard_bytes).alias("parts")
        skewed_keys = key_sizes.filter(F.col("weight") > shard_bytes).select(
            "home", num_parts
        )
        return cls(total_bytes // shard_bytes + 1, broadcast_if_small(skewed_keys))

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add a ``parts`` column with the number of parts that each row's key is split into."""
        if self.crowded is None:
            return df.withColumn("parts", F.lit(1).cast("long"))
        return df.join(self.crowded, "home", "left").fillna({"parts": 1})

    def to_own_part(self, df: DataFrame, *salt_cols: str) -> DataFrame:
        """Assign each row one ``shard``, salted by ``salt_cols``. Requires a ``parts`` column."""
        salt = F.pmod(F.xxhash64("home", "parts", *salt_cols), F.col("parts"))
        return df.withColumn("shard", self._shard(salt))

    def to_every_part(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``shard`` of its key. Requires a ``parts`` column."""
        salts = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
        return df.withColumn("shard", F.explode(F.transform(salts, self._shard)))

    def _shard(self, salt: Column) -> Column:
        shared_shard = F.pmod(F.xxhash64("home"), F.lit(self.shards))
        return F.when(F.col("parts") > 1, F.xxhash64("home", salt)).otherwise(
            shared_shard
        )


def assign_block_join_shards(
    left: DataFrame,
    right: DataFrame,
    salt_col: str,
    row_bytes: Column,
    default_bytes: int,
) -> DataFrame:
    """Shard two pinned DataFrames so every left/right pair with the same ``home`` is co-located.

    For each key, both sides are split into blocks of half the shard size. Each combination of a
    left and a right block gets its own ``shard``.
    """
    weight = F.least(
        2 * row_bytes / _get_shard_bytes(left, default_bytes), F.lit(1 / _MIN_PART_ROWS)
    )
    x_dims, y_dims = (
        df.groupBy("home").agg(F.ceil(F.sum(weight))) for df in (left, right)
    )
    grid = broadcast_if_small(
        pin(x_dims.toDF("home", "x").join(y_dims.toDF("home", "y"), "home"))
    )

    def assign_shards(df: DataFrame, hash_dim: str, copy_dim: str) -> DataFrame:
        return (
            df.join(grid, "home")
            .withColumn(hash_dim, F.pmod(F.xxhash64(salt_col), F.col(hash_dim)))
            .withColumn(
                copy_dim,
                F.explode(F.sequence(F.lit(0).cast("long"), F.col(copy_dim) - 1)),
            )
            .select(*left.columns, F.xxhash64("home", "x", "y").alias("shard"))
        )

    return assign_shards(left, "x", "y").union(assign_shards(right, "y", "x"))


def _get_shard_bytes(df: DataFrame, default: int) -> int:
    return int(df.sparkSession.conf.get(SHARD_BYTES_SETTING, str(default)))
