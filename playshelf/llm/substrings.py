"""Substring deduplication: use recompression to remove passages that appear in an earlier document.

Recompression assigns each window of words one high-level symbol, which is the same for identical
windows (see `recompression`). Adjacent windows with the same symbol are merged into a span, so only
about one row per dozen words is shuffled. Three passes then identify the duplicates:

1. Drop spans whose symbol appears in no other document, since they cannot contain a duplicate.
2. Mark spans that appear verbatim in an earlier document as duplicates in full.
3. Check the remaining spans, which lie at the edges of duplicates, window by window.

Passages are compared by 128-bit digests. Each pass aggregates and joins the result back, so even a
hot key, such as a passage shared by a third of all documents, is never collected in one place.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.functions.arrow import Batches, list_lengths, to_ragged_list_array
from playshelf.llm.corpus import temp_column_name, stage_result, with_struct_fields
from playshelf.llm.recompression import window_symbols
from playshelf.llm.text import (
    Words,
    hash_ranges,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    from_utf8_buffers,
    to_utf8_buffers,
)
from playshelf.storage.scratch import stage

# Document ids may not be unique, so the key also includes a hash of the text.
_TEXT_KEY = ["doc_id", "text_hash"]
_PASSAGE_SCHEMA = "doc_id bigint, text_hash int, start int, digest binary"
_DEDUP_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start bigint, end bigint>>"


def remove_duplicate_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also appears in a document with a smaller id.

    Windows are matched against the original input. Words are removed with their trailing whitespace, and
    the rest of `text` is unchanged. Adds or overwrites n_words, n_removed and removed_spans (zero-based
    [start, end) word offsets). All rows and other columns are preserved. Null texts stay null and have
    zero words, and long texts are not truncated. A text is never deduplicated against itself or other
    rows with the same id. Rows with a null id keep their text and are excluded from matching.
    Empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.hash("text").alias("text_hash"), "text"
    )
    duplicates = stage_result(
        docs.sparkSession,
        lambda: _find_duplicate_windows(texts.where("doc_id IS NOT NULL"), window),
    )

    @F.arrow_udf(_DEDUP_RESULT_SCHEMA)
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, spans in batches:
            for rows in chunk_slices(batch):
                yield _remove_spans(batch[rows], spans[rows], window)

    id_col = temp_column_name()
    hash_col = temp_column_name()
    spans_col = temp_column_name()
    join_condition = (F.col("doc_id") == F.col(id_col)) & (
        F.hash("text") == F.col(hash_col)
    )
    joined = docs.join(
        duplicates.toDF(id_col, hash_col, spans_col), join_condition, "left"
    )
    return with_struct_fields(joined, remove_spans_udf("text", spans_col)).drop(
        id_col, hash_col, spans_col
    )


def _find_duplicate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return the (start, n_windows) spans duplicated from earlier documents, for each text that has any."""
    spark = texts.sparkSession

    def find_candidate_spans() -> DataFrame:
        return _filter_shared_symbols(stage(_extract_spans(texts, window)))

    spans = stage_result(
        spark, lambda: _with_first_doc_id(stage_result(spark, find_candidate_spans))
    )
    is_duplicate = F.coalesce(F.col("first_holder") < F.col("doc_id"), F.lit(False))
    # From here on, the first occurrence of a duplicated span represents all its copies.
    unresolved = stage(
        _collect_spans_per_text(_filter_shared_symbols(spans.where(~is_duplicate)))
    )
    windows = _with_first_doc_id(
        stage(_explode_windows(texts.join(unresolved, _TEXT_KEY), window))
    )
    duplicates = windows.where(is_duplicate).select(
        *_TEXT_KEY, "start", F.lit(1).alias("n_windows")
    )
    return _collect_spans_per_text(
        duplicates.union(spans.where(is_duplicate).select(*duplicates.columns))
    )


def _filter_shared_symbols(spans: DataFrame) -> DataFrame:
    return spans.join(
        stage(_find_cross_document_keys(spans, "symbol").select("symbol")),
        "symbol",
        "left_semi",
    )


def _with_first_doc_id(passages: DataFrame) -> DataFrame:
    """Add the smallest doc_id with the same digest, or null if the digest appears in only one document."""
    return passages.join(
        stage(_find_cross_document_keys(passages, "digest")), "digest", "left"
    ).drop("digest")


def _find_cross_document_keys(df: DataFrame, key: str) -> DataFrame:
    doc_id_bounds = df.groupBy(key).agg(
        F.min("doc_id").alias("first_holder"), F.max("doc_id").alias("last_holder")
    )
    return doc_id_bounds.where("first_holder < last_holder").drop("last_holder")


def _collect_spans_per_text(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*_TEXT_KEY).agg(
        F.collect_set(F.struct("start", "n_windows")).alias("stretches")
    )


def _extract_spans(texts: DataFrame, window: int) -> DataFrame:
    def parse(batches: Batches) -> Batches:
        for batch in (
            batch[rows]
            for batch in batches
            for rows in chunk_slices(batch["text"], 2**19)
        ):
            words = Words.of(batch["text"])
            positions = concat_ranges(
                words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
            )
            if not len(positions):
                continue
            hashes = words.hashes()
            symbols, symbol_starts = (
                column[positions]
                for column in window_symbols(hashes, window, (window + 1) // 2)
            )
            first_idx = np.flatnonzero(
                np.append(True, (np.diff(symbols) != 0) | (np.diff(symbol_starts) != 0))
            )
            starts = positions[first_idx]
            n_windows = np.diff(first_idx, append=len(positions))
            spans = _build_passage_batch(
                batch, words, hashes, starts, n_windows + window - 1
            )
            spans = spans.append_column("n_windows", pa.array(n_windows, pa.int32()))
            yield spans.append_column(
                "symbol", pa.array(symbols[first_idx].view(np.int64))
            )

    return texts.mapInArrow(parse, f"{_PASSAGE_SCHEMA}, n_windows int, symbol bigint")


def _explode_windows(texts: DataFrame, window: int) -> DataFrame:
    """Explode each text's spans into one row per window."""

    def expand(batches: Batches) -> Batches:
        for batch in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        ):
            words = Words.of(batch["text"])
            yield _build_passage_batch(
                batch,
                words,
                words.hashes(),
                concat_ranges(*_locate_spans(batch["stretches"], words)),
                window,
            )

    return texts.mapInArrow(expand, _PASSAGE_SCHEMA)


def _build_passage_batch(
    batch: pa.RecordBatch,
    words: Words,
    hashes: np.ndarray,
    starts: np.ndarray,
    n_words: np.ndarray | int,
) -> pa.RecordBatch:
    """Build a (doc_id, text_hash, start, digest) row for each of the given word ranges."""
    text_idx = words.owners[starts]
    passages = batch.select(_TEXT_KEY).take(text_idx)
    passages = passages.append_column(
        "start", pa.array(starts - words.offsets[text_idx], pa.int32())
    )
    return passages.append_column(
        "digest", hash_ranges(hashes, starts, starts + n_words)
    )


def _locate_spans(spans: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text span lists into batch-level word offsets and window counts."""
    starts, n_windows = (field.to_numpy() for field in spans.flatten().flatten())
    return starts + np.repeat(words.offsets[:-1], list_lengths(spans)), n_windows


def _remove_spans(texts: pa.Array, spans: pa.Array, window: int) -> pa.StructArray:
    words, (data, text_offsets) = Words.of(texts), to_utf8_buffers(texts)
    starts, n_windows = _locate_spans(spans, words)
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(
        (starts + n_windows + window - 1)[order]
    )
    text_idx = np.searchsorted(words.offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    starts, ends, text_idx = (
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
        text_idx[is_boundary[:-1]],
    )

    byte_starts = words.starts[starts]
    n_bytes = (
        np.minimum(np.append(words.starts, len(data))[ends], text_offsets[text_idx + 1])
        - byte_starts
    )
    n_removed, n_removed_bytes = (
        np.bincount(text_idx, sizes, len(texts)).astype(np.int64)
        for sizes in (ends - starts, n_bytes)
    )
    deduplicated = from_utf8_buffers(
        np.delete(data, concat_ranges(byte_starts, n_bytes)),
        text_offsets - lengths_to_offsets(n_removed_bytes),
    ).cast(pa.string())
    bounds = [starts - words.offsets[text_idx], ends - words.offsets[text_idx]]
    removed_spans = to_ragged_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
        np.bincount(text_idx, None, len(texts)),
    )
    columns = [
        pc.if_else(texts.is_valid(), deduplicated, None),
        words.counts,
        n_removed,
        removed_spans,
    ]
    return pa.StructArray.from_arrays(
        columns, ["text", "n_words", "n_removed", "removed_spans"]
    )
