"""Vectorized text utilities that represent bytes and words as NumPy arrays to avoid per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum bytes of text a task processes at once. A single larger text gets its own chunk.
_CHUNK_BYTES = 2 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA, _FIRST_MIXER, _SECOND_MIXER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def chunk_slices(texts: pa.Array, max_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each small enough to process in memory."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        byte_offset = ends[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(ends, byte_offset + max_bytes, "right"))
        )
        yield slice(start, stop)
        start = stop
    # Workers are reused, so Arrow would otherwise retain one operator's peak memory for the whole application.
    pa.default_memory_pool().release_unused()


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    return (texts[rows] for texts in batches for rows in chunk_slices(texts))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets without copying. Inverse of `to_utf8_buffers`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair."""
    mixed = left * _GOLDEN_GAMMA + right
    mixed ^= mixed >> 30
    mixed *= _FIRST_MIXER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MIXER
    mixed ^= mixed >> 31
    return mixed


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return a 128-bit hash of each slice `values[start:end]`."""
    view = memoryview(values)
    bounds = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array(
        [xxhash.xxh3_128_digest(view[start:end]) for start, end in bounds], pa.binary()
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, split on ASCII whitespace (space, and tab through carriage return).

    Word i is `data[starts[i]:ends[i]]`, and text t contains the words from `offsets[t]` up to `offsets[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_offsets = to_utf8_buffers(texts)
        in_word = _is_non_whitespace(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = from_utf8_buffers(
            self.data[_is_non_whitespace(self.data)],
            lengths_to_offsets(self.ends - self.starts),
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word: the sum over its 8-byte chunks, each hashed with the remaining length."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - starts).astype(np.uint64)
            return combine_hashes(
                combine_hashes(
                    uint64_view[starts] << 64 - 8 * np.minimum(remaining, 8), 0
                ),
                remaining,
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_word_idx = np.flatnonzero(self.ends - self.starts > 8)
        n_extra_chunks = (
            self.ends[long_word_idx] - self.starts[long_word_idx] - 1
        ) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + 8 * concat_ranges(1, n_extra_chunks),
                self.ends[word_idx],
            ),
        )
        return hashes


def word_count(text: Column | str) -> Column:
    """Count the words in `text`, returning 0 for null."""

    @F.arrow_udf("bigint")
    def count_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(Words.of(texts).counts)

    return count_words(text)


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
