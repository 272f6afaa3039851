"""Pack each group of numeric rows into one binary value, for tables that tasks read repeatedly.

Spark converts an array of structs to Arrow one number at a time, but copies a binary value in bulk.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playshelf.functions.arrow import Batches, rebatch_by_entries, list_lengths

_RECORDS_PER_CHUNK = 100_000
_BUNDLE_BYTES = 512
_INTEGER = np.dtype("<i8")


class Groups(NamedTuple):
    """Records grouped by key: the distinct keys, their concatenated records, and the record count per key."""

    keys: np.ndarray
    records: np.ndarray
    lengths: np.ndarray

    @classmethod
    def summed(
        cls, keys: np.ndarray, records: np.ndarray, group_by: Sequence[str]
    ) -> "Groups":
        """Group records by key and the `group_by` fields and sum the other fields. Boolean fields are ORed."""
        order = np.lexsort([*(records[name] for name in reversed(group_by)), keys])
        keys, records = keys.take(order), records.take(order)
        run_starts = _find_run_starts(keys, *(records[name] for name in group_by))
        sums = records.take(run_starts)
        if len(sums) < len(records):
            for name in set(records.dtype.names) - set(group_by):
                sums[name] = np.add.reduceat(records[name], run_starts)
        key_starts = _find_run_starts(keys[run_starts])
        return cls(
            keys[run_starts[key_starts]], sums, np.diff(key_starts, append=len(sums))
        )

    def where(self, mask: np.ndarray) -> "Groups":
        return Groups(
            self.keys[mask],
            self.records.compress(mask.repeat(self.lengths)),
            self.lengths[mask],
        )

    def count_nonzero(self, field: str) -> np.ndarray:
        """Count the records with a nonzero `field` for each key."""
        return np.add.reduceat(
            self.records[field] != 0,
            np.cumsum(self.lengths) - self.lengths,
            dtype=np.int64,
        )

    def bundles(self) -> pa.RecordBatch:
        """Pack into binary columns (keys, lengths, records), bundling small groups to cut Spark's per-row overhead."""
        ends = np.cumsum(self.lengths)
        starts = _find_run_starts(ends * self.records.itemsize // _BUNDLE_BYTES)
        n_keys = np.diff(starts, append=len(ends))
        n_records = np.add.reduceat(self.lengths, starts)
        keys, lengths = (
            pack_records(values.astype(_INTEGER), n_keys)
            for values in (self.keys, self.lengths)
        )
        return pa.record_batch(
            {
                "keys": keys,
                "lengths": lengths,
                "records": pack_records(self.records, n_records),
            }
        )


def flatten_bundles(
    bundles: Batches, key_col: str, dtype: np.dtype, output_col: str
) -> Batches:
    """Expand the output of `Groups.bundles` to one row per key, with its packed records in `output_col`."""
    for batch in filter(len, bundles):
        keys, lengths = (
            unpack_records(pa.chunked_array([batch[name]]), _INTEGER)[0]
            for name in ("keys", "lengths")
        )
        records, _ = unpack_records(pa.chunked_array([batch["records"]]), dtype)
        yield pa.record_batch(
            {key_col: keys, output_col: pack_records(records, lengths)}
        )


def sum_and_map_groups(
    df: DataFrame,
    key_col: str,
    group_by: Sequence[str],
    dtype: np.dtype,
    map_fn: Callable[[Iterator[Groups]], Batches],
    schema: str,
) -> DataFrame:
    """Sum the `dtype` fields by the bigint `key_col` and `group_by`, and pass each key's full group to `map_fn`.

    This takes one shuffle. Map-side partial aggregation avoids shuffling every copy of a heavily
    duplicated row. Values must not be null.
    """

    def compute_partial_sums(batches: Batches) -> Batches:
        for chunk in rebatch_by_entries(batches, None, _RECORDS_PER_CHUNK):
            records = np.empty(chunk.num_rows, dtype)
            for name in dtype.names:
                records[name] = chunk[name].to_numpy()
            groups = Groups.summed(
                chunk[key_col].to_numpy().astype(np.int64, copy=False),
                records,
                group_by,
            )
            yield pa.record_batch(
                {
                    key_col: groups.keys,
                    "records": pack_records(groups.records, groups.lengths),
                }
            )

    def merge_partial_sums(batches: Batches) -> Iterator[Groups]:
        pending = Groups(
            np.empty(0, np.int64), np.empty(0, dtype), np.empty(0, np.int64)
        )
        for chunk in rebatch_by_entries(
            batches, "records", _RECORDS_PER_CHUNK * dtype.itemsize
        ):
            records, lengths = unpack_records(chunk["records"], dtype)
            keys = np.append(pending.keys, chunk[key_col].to_numpy()).repeat(
                np.append(pending.lengths, lengths)
            )
            groups = Groups.summed(
                keys, np.concatenate([pending.records, records]), group_by
            )
            # Carry over the last key, since its records may continue in the next chunk.
            is_last = groups.keys == groups.keys[-1]
            pending = groups.where(is_last)
            if len(groups.keys) > 1:
                yield groups.where(~is_last)
        if len(pending.keys):
            yield pending

    partial_df = df.select(key_col, *dtype.names).mapInArrow(
        compute_partial_sums, f"{key_col} bigint, records binary"
    )
    sorted_df = partial_df.repartition(key_col).sortWithinPartitions(key_col)
    return sorted_df.mapInArrow(
        lambda batches: map_fn(merge_partial_sums(batches)), schema
    )


def pack_records(records: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `records` into consecutive slices of the given lengths and pack each into one binary value."""
    offsets = np.append(0, np.cumsum(lengths)) * records.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def unpack_records(
    packed: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated records of all packed values, and the record count per value."""
    lengths = list_lengths(packed) // dtype.itemsize
    large_binary = packed.cast(pa.large_binary())
    combined = (
        large_binary.chunk(0)
        if large_binary.num_chunks == 1
        else large_binary.combine_chunks()
    )
    _, offsets, data = combined.buffers()
    return (
        np.frombuffer(
            data,
            dtype,
            lengths.sum(),
            np.frombuffer(offsets, np.int64)[combined.offset],
        ),
        lengths,
    )


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any of the columns changes value."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_start)
