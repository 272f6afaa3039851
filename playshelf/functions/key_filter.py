"""A Bloom filter built from DataFrame operations, for pre-filtering large rows before a selective join."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter has at most 2 ** _ADDRESS_BITS 64-bit words, and each key sets _BITS_PER_KEY bits in one of them.
_ADDRESS_BITS, _BITS_PER_KEY = 21, 3


def split_by_key_filter(
    df: DataFrame, keys_df: DataFrame, *key_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `keys_df` and rows that definitely don't.

    The broadcast filter has a fixed maximum size. Its false positive rate is about 5% at 20 million
    keys and rises beyond that, so an exact join must follow. The `key_cols` must have the same types
    on both sides.
    """
    index_col = f"_{uuid.uuid4().hex}"
    word_col = f"_{uuid.uuid4().hex}"
    key_hash = F.xxhash64(*key_cols)
    word_index = F.shiftrightunsigned(key_hash, 64 - _ADDRESS_BITS)
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_df = keys_df.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(key_mask).alias(word_col)
    )
    joined_df = df.join(F.broadcast(bloom_df), word_index == F.col(index_col), "left")
    may_match = F.col(word_col).bitwiseAND(key_mask).eqNullSafe(key_mask)
    return joined_df.where(may_match).drop(index_col, word_col), joined_df.where(
        ~may_match
    ).drop(index_col, word_col)
