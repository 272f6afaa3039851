"""Pack documents into training sequences, splitting only those longer than a sequence.

Spark builds a histogram of chunk lengths. Regardless of corpus size, it has at most as many rows as
a sequence has tokens, and bin completion turns it into a packing plan for the whole corpus. Spark
then ranks the chunks of each length, and the rank determines each chunk's slot.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions.arrow import Batches, create_local_df
from playshelf.llm.bin_completion import PackingPlan, solve_bin_packing
from playshelf.llm.corpus import temp_column_name
from playshelf.llm.prefix_sums import with_exclusive_prefix_sum
from playshelf.llm.text import (
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    from_utf8_buffers,
)
from playshelf.llm.tokens import Encoder, Vocabulary
from playshelf.storage.scratch import stage

# Chunks of a given length with ranks in [`first`, `end`) fill consecutive sequences, `each` per sequence.
_SLOTS_SCHEMA = "length bigint, first bigint, end bigint, each bigint, first_sequence bigint, first_offset bigint"


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into chunks of at most `capacity` tokens.

    Returns (doc_id, piece, start, length, ids), where `ids` holds little-endian 32-bit integers. Only
    a document's first chunk may be shorter than `capacity`. A null or empty text yields just `end_id`.
    Each row is a separate document, even with duplicate rows or null or duplicate ids. Other columns
    are ignored, and empty input returns no rows.
    """

    def tokenize_and_chunk(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary)
        for batch in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        ):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            n_chunks = -(-sizes // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_indices = concat_ranges(0, n_chunks)
            ends = (
                sizes[doc_indices]
                - (n_chunks[doc_indices] - 1 - chunk_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            id_bytes = from_utf8_buffers(
                ids.view(np.uint8), 4 * lengths_to_offsets(lengths)
            ).cast(pa.binary())
            columns = [
                batch["doc_id"].take(doc_indices),
                chunk_indices.astype(np.int32),
                ends - lengths,
                lengths,
                id_bytes,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int, max_steps: int = 10_000) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and a zero-based, gapless `offset` in that sequence.

    Each `length` must be between 1 and `capacity`. Every row gets its own slot, including duplicates,
    and chunks of equal length are assigned to slots at random. `max_steps` limits only the search for
    a plan with fewer sequences than best fit. Existing `sequence_id` and `offset` columns are
    overwritten; other columns are preserved.
    """
    sort_col = temp_column_name()
    rank_col = temp_column_name()
    slot_col = temp_column_name()
    chunks = stage(
        chunks.withColumn(sort_col, F.xxhash64(F.monotonically_increasing_id()))
    )
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in chunks.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        counts[length] = count
    slots = create_local_df(
        chunks.sparkSession,
        _iter_slots(solve_bin_packing(counts, max_steps)),
        _SLOTS_SCHEMA,
    )

    ranked_df = with_exclusive_prefix_sum(
        chunks, rank_col, F.lit(1), "length", F.col(sort_col)
    )
    length, first, end, per_sequence, first_sequence, first_offset = (
        F.col(slot_col)[name] for name in slots.columns
    )
    join_condition = (
        (F.col("length") == length)
        & (F.col(rank_col) >= first)
        & (F.col(rank_col) < end)
    )
    # Safe to broadcast at any chunk count: a plan has a few patterns per length and at most one per search step.
    assigned_df = ranked_df.join(
        F.broadcast(slots.select(F.struct("*").alias(slot_col))), join_condition
    )
    relative_rank = F.col(rank_col) - first
    position_columns = {
        "sequence_id": first_sequence
        + F.call_function("div", relative_rank, per_sequence),
        "offset": first_offset + relative_rank % per_sequence * length,
    }
    return assigned_df.withColumns(position_columns).drop(sort_col, rank_col, slot_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return (sequence_id, ids, offsets, doc_ids): each sequence's tokens, chunk offsets and source document ids."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    sequences = packed_df.groupBy("sequence_id").agg(chunks)
    columns = {
        "ids": ids,
        "offsets": F.col("pieces.offset"),
        "doc_ids": F.col("pieces.doc_id"),
    }
    return sequences.withColumns(columns).drop("pieces")


def _iter_slots(plan: PackingPlan) -> Iterator[tuple[int, ...]]:
    n_assigned, sequence_id = Counter(), 0
    for pattern, n_repeats in plan:
        offset = 0
        for length, count in Counter(pattern).items():
            yield length, n_assigned[length], n_assigned[
                length
            ] + count * n_repeats, count, sequence_id, offset
            n_assigned[length] += count * n_repeats
            offset += count * length
        sequence_id += n_repeats
