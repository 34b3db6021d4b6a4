"""Deterministic sampling based on a hash of seed and key, so results are stable across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions import ColumnOrName

DEFAULT_SEED = 7


def seeded_hash(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a seeded 64-bit hash of the key. Different salts give independent hashes."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def is_sampled(
    key: ColumnOrName, fraction: float, seed: int, salt: str = "holdout"
) -> Column:
    """Return true for approximately ``fraction`` of the keys."""
    return F.shiftrightunsigned(seeded_hash(key, seed, salt), 11) < int(
        fraction * 2**53
    )


def random_bucket(
    key: ColumnOrName, n_buckets: int, seed: int, salt: str = "fold"
) -> Column:
    """Assign each key uniformly to a bucket from 0 to ``n_buckets - 1``."""
    return F.pmod(seeded_hash(key, seed, salt), F.lit(n_buckets)).cast("int")
