"""Join helpers for size-checked broadcasts, null-safe keys and salting of skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_columns
from tillroll.workspace import pin

BROADCAST_LIMIT_SETTING = "spark.tillroll.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Any key outside the 1,000 most frequent accounts for at most 0.1% of the rows.
MAX_SALTED_KEYS = 1000
ROWS_PER_SALT = 2_000_000


def fits_broadcast(pinned_df: DataFrame) -> bool:
    """Measure a pinned table of flat columns against ``spark.tillroll.broadcastLimitBytes``."""
    limit = pinned_df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    variable_width_columns = [
        name for name, dtype in pinned_df.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = F.lit(16 * (len(pinned_df.columns) + 1))
    row_bytes = sum_columns(
        [
            fixed_bytes,
            *[F.zeroifnull(F.octet_length(name)) for name in variable_width_columns],
        ]
    )
    return (pinned_df.agg(F.sum(row_bytes)).first()[0] or 0) <= int(limit)


def broadcast_if_small(pinned_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a pinned DataFrame if it fits; otherwise joins shuffle as usual."""
    return F.broadcast(pinned_df) if fits_broadcast(pinned_df) else pinned_df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal. Only the left key columns are kept."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_skewed_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Column | str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join a potentially skewed fact table to a lookup table with one row per ``key``.

    The lookup is broadcast if it fits. Otherwise the join is salted: each hot key's rows are
    hashed by ``spread_by`` into buckets of roughly ``rows_per_salt`` rows, and its lookup row is
    replicated for each salt value.
    """
    lookup_df = pin(lookup_df)
    if fits_broadcast(lookup_df):
        return null_safe_join(fact_df, F.broadcast(lookup_df), [key], "left")

    hot_keys_df = (
        fact_df.groupBy(key)
        .count()
        .orderBy(F.desc("count"), key)
        .limit(MAX_SALTED_KEYS)
    )
    salts_per_key = F.ceil(F.col("count") / rows_per_salt).alias("_parts")
    salt_counts_df = F.broadcast(pin(hot_keys_df.select(key, salts_per_key)))
    salt_count = F.coalesce("_parts", F.lit(1))
    salted_fact_df = null_safe_join(fact_df, salt_counts_df, [key], "left").select(
        *fact_df.columns, F.pmod(F.xxhash64(spread_by), salt_count).alias("_salt")
    )
    salted_lookup_df = null_safe_join(lookup_df, salt_counts_df, [key], "left").select(
        *lookup_df.columns,
        F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("_salt"),
    )
    return null_safe_join(
        salted_fact_df, salted_lookup_df, [key, "_salt"], "left"
    ).drop("_salt")
