import functools
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playshelf.functions.arrow import create_local_df
from playshelf.llm.bin_completion import (
    best_fit_decreasing,
    solve_bin_packing,
    lower_bound,
    n_bins,
    undominated_patterns,
)
from playshelf.llm.corpus import DOCUMENTS_SCHEMA
from playshelf.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from playshelf.llm.queries import packed_sequences
from playshelf.llm.tokens import DEFAULT_TOKENIZER, Vocabulary
from tests.llm.made_up import EDGE_CASE_ROWS


@functools.cache
def _optimal_bin_count(
    lengths: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(rooms)
    next_states = [
        (*rooms[:i], residual - lengths[0], *rooms[i + 1 :])
        for i, residual in enumerate((*rooms, capacity))
    ]
    return min(
        _optimal_bin_count(lengths[1:], capacity, tuple(sorted(state)))
        for state in next_states
        if min(state) >= 0
    )


def _naive_best_fit_bin_count(lengths: list[int], capacity: int) -> int:
    residuals = []
    for length in sorted(lengths, reverse=True):
        residuals += [capacity] * (max(residuals, default=0) < length)
        residuals[
            residuals.index(
                min(residual for residual in residuals if residual >= length)
            )
        ] -= length
    return len(residuals)


def _assert_contiguous_packing(chunks: list, capacity: int) -> None:
    seq_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= capacity
    )


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, n_improved = random.Random(1), 0
    for _ in range(300):
        capacity = rng.randint(10, 40)
        lengths = [
            rng.randint(capacity // 6, rng.choice([capacity // 2] * 4 + [capacity]))
            for _ in range(9)
        ]
        counts = np.bincount(lengths, minlength=capacity + 1)
        plan = solve_bin_packing(counts)
        assert sorted(
            length for pattern, repeats in plan for length in pattern * repeats
        ) == sorted(lengths)
        assert all(sum(pattern) <= capacity for pattern, _ in plan)
        assert (
            lower_bound(counts)
            <= n_bins(plan)
            == _optimal_bin_count(tuple(sorted(lengths)[::-1]), capacity)
        )
        assert n_bins(best_fit_decreasing(counts)) == _naive_best_fit_bin_count(
            lengths, capacity
        )
        n_improved += n_bins(plan) < n_bins(best_fit_decreasing(counts))
    assert n_improved >= 5


def test_empty_input_uses_no_bins():
    assert solve_bin_packing(np.zeros(9, np.int64)) == []


def test_generates_only_undominated_patterns():
    counts = np.bincount([9, 7, 4, 3, 3, 2], minlength=11).tolist()
    assert list(undominated_patterns(counts, 10, 10, itertools.count())) == [
        (7, 3),
        (9,),
    ]


def test_plan_stays_compact_for_billions_of_chunks():
    counts = np.bincount([5, 4, 3, 3, 3, 2], minlength=11) * 10**10
    plan = solve_bin_packing(counts)
    assert len(plan) < 10 and n_bins(plan) == 2 * 10**10 < n_bins(
        best_fit_decreasing(counts)
    )


def test_sample_documents_are_chunked_and_packed_no_worse_than_best_fit(
    spark, sample_dir
):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    documents = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    expected = []
    for doc_id, encoding in zip(
        documents["doc_id"], tokenizer.encode_batch(documents["text"]), strict=True
    ):
        ids = np.array([*encoding.ids, 2], "<u4")
        for chunk_idx, (start, end) in enumerate(
            itertools.pairwise([0, *range(len(ids), 0, -1024)[::-1]])
        ):
            expected.append(
                (
                    doc_id,
                    chunk_idx,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                )
            )

    chunks = sorted(packed_sequences(spark, sample_dir).collect())
    assert [chunk[:5] for chunk in chunks] == expected
    _assert_contiguous_packing(chunks, 1024)
    lengths = [chunk.length for chunk in chunks]
    assert len({chunk.sequence_id for chunk in chunks}) <= _naive_best_fit_bin_count(
        lengths, 1024
    )


def test_edge_cases_and_long_text_round_trip_through_sequences(spark):
    long_row = (1, " word" * 50_000, "aa", "web", 0)
    docs = create_local_df(
        spark, [*EDGE_CASE_ROWS, long_row], DOCUMENTS_SCHEMA
    ).withColumn("piece", F.lit("x"))
    chunks_df = chunk_documents(docs, Vocabulary.load(), capacity=8, end_id=2)
    packed_df = pack_chunks(
        chunks_df.withColumns(dict.fromkeys(["offset", "first"], F.lit("x"))), 8
    )
    rows = packed_df.collect()
    _assert_contiguous_packing(rows, 8)
    assert Counter(row.doc_id for row in rows) == {
        None: 2,
        901: 1,
        902: 1,
        903: 1,
        904: 2,
        1: 6251,
    }
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
    assert pack_chunks(chunks_df.limit(0), 8).collect() == []


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces have no length"):
        pack_chunks(create_local_df(spark, zip([3, 9, None]), "length bigint"), 8)
