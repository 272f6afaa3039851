"""Range checks and conversions for user ids and other integers.

User ids exceed 2^53, so they are never cast to double. Range checks use comparisons rather than
subtraction, because comparisons cannot overflow and are pushed down to the Parquet scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playshelf.defaults import USER_ID_OFFSET

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
INT64_MIN = -(2**63)
INT64_MAX = 2**63 - 1


def fits_int32(value: Column, offset: int = 0) -> Column:
    """Check whether `value - offset` fits in a signed 32-bit integer."""
    return value.between(
        max(offset + INT32_MIN, INT64_MIN), min(offset + INT32_MAX, INT64_MAX)
    )


def compact_id(user_id: Column, offset: int = USER_ID_OFFSET) -> Column:
    """Return `user_id - offset` as an int, or null if it would overflow."""
    return F.when(fits_int32(user_id, offset), (user_id - offset).cast("int"))
