"""Conversions between Arrow batches and NumPy arrays, for operators that run Python code on executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column with `width` numbers per row to a float64 matrix."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), width)


def to_list_array(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to a list column, optionally keeping only the entries where `mask` is true."""
    if mask is None:
        return to_ragged_list_array(
            matrix.ravel(), np.full(len(matrix), matrix.shape[1])
        )
    return to_ragged_list_array(matrix[mask], mask.sum(axis=1))


def to_ragged_list_array(
    values: np.ndarray, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Build a list column by splitting `values` into consecutive slices of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(values)
    )


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null. Binary values are measured in bytes."""
    length_fn = (
        pc.binary_length
        if lists.type in (pa.binary(), pa.large_binary())
        else pc.list_value_length
    )
    return length_fn(lists).fill_null(0).to_numpy().astype(np.int64)


def split_batches(batches: Iterable[pa.RecordBatch], max_rows: int) -> Batches:
    """Split the input into non-empty batches of at most `max_rows` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def rebatch_by_entries(
    batches: Iterable[pa.RecordBatch], list_column: str | None, n_entries: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables that each hold a total of about `n_entries` entries in `list_column`.

    An empty list counts as one entry. If `list_column` is None, each row counts as one entry.
    """
    buffered, remaining = [], n_entries
    for batch in batches:
        while batch.num_rows:
            lengths = (
                list_lengths(batch[list_column])
                if list_column
                else np.ones(batch.num_rows, np.int64)
            )
            cum_lengths = np.cumsum(np.maximum(lengths, 1))
            n_rows = min(
                int(np.searchsorted(cum_lengths, remaining)) + 1, batch.num_rows
            )
            buffered.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining = remaining - cum_lengths[n_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining = [], n_entries
    if buffered:
        yield pa.Table.from_batches(buffered)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or labels, that can be evaluated without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
