"""Deterministic hash-based sampling by key, independent of row order, partitioning and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_in_hash_sample(
    fraction: float, salt: str, seed: int, keys: Sequence[str]
) -> Column:
    """Return true for about `fraction` of the keys: those that hash into the top of the hash range."""
    return (
        _seeded_hash(salt, seed, keys) >= f"{int(2**32 * (1 - fraction)):08x}"
        if fraction > 0
        else F.lit(False)
    )


def bucket(n_buckets: int, salt: str, seed: int, keys: Sequence[str]) -> Column:
    """Return the key's seeded hash modulo `n_buckets`."""
    return (
        F.conv(_seeded_hash(salt, seed, keys), 16, 10).cast("bigint") % n_buckets
    ).cast("int")


def hash_exponential(seed: int, keys: Sequence[str | Column]) -> Column:
    """Hash the key to an exponentially distributed value with mean 1."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11)
    return -F.log((bits + 1) / float(2**53))


def _seeded_hash(salt: str, seed: int, keys: Sequence[str]) -> Column:
    """Return the first eight hex digits of the MD5 of 'salt:seed:key:key', which other systems can reproduce.

    Different salts give independent hashes.
    """
    return F.substring(F.md5(F.concat_ws(":", F.lit(f"{salt}:{seed}"), *keys)), 1, 8)
