"""Building blocks for operators that use only Spark's built-in array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative ints. `numbers` should be a column or be bound by `let`.

    Appending copies the array, so long arrays are scanned in blocks, each seeded with the preceding blocks' total.
    """

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(merge(_last(acc), x))),
        )

    def scan_from_offsets(blocks: Column, offsets: Column) -> Column:
        return F.transform(
            blocks,
            lambda block, i: F.slice(scan(block, offsets[i]), 2, _SCAN_BLOCK_SIZE),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), merge))
        return F.flatten(
            let(
                scan(totals, F.lit(0)),
                lambda offsets: scan_from_offsets(blocks, offsets),
            )
        )

    block_starts = F.sequence(
        F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
    )
    return let(
        F.transform(
            block_starts, lambda start: F.slice(numbers, start, F.lit(_SCAN_BLOCK_SIZE))
        ),
        scan_blocks,
    )


def _last(values: Column) -> Column:
    return F.element_at(values, -1)
