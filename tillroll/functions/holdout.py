"""Deterministic, hash-based train/test split."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_holdout(key: Column | str, seed: int, share: float = 0.2) -> Column:
    """Check whether the key is in a random holdout set containing about ``share`` of all keys.

    Membership depends only on a hash of the seed and the key. Unlike ``randomSplit``, it is
    stable across repartitioning, task retries and newly added rows.
    """
    if not 0 < share < 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    return F.xxhash64(F.lit(seed), key) < int(share * 2**64) - 2**63
