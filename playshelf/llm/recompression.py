"""Locally consistent parsing by recompression (Jeż, 2015), used to assign a symbol to each window of words.

Levels alternate between run compression, which replaces each run of one symbol with a new symbol, and
pair compression, which does the same for each adjacent "left" and "right" symbol. A symbol's name and
side are derived from a content hash, so they are consistent across tasks without a shared dictionary.

Identical passages get identical symbols, except near their boundaries. To track exactly where, each
symbol records its context: the range of words inspected to form it. The same symbol is formed wherever
those words occur, so symbols whose context lies inside a window depend only on that window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from playshelf.llm.text import combine_hashes


class Symbols(NamedTuple):
    """Symbols in text order. Each covers the words [start, end) and has the context [low, high)."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(column[indices] for column in self))


def window_symbols(
    words: np.ndarray, window: int, max_context: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the name and start of the longest interior symbol of each sliding window over `words` (hashes).

    Identical windows get the same name at the same relative offset, regardless of the surrounding text.
    Only symbols with a context of at most `max_context` words are considered. A smaller limit makes more
    adjacent windows share a symbol, but also makes different windows share a name more often.
    """
    levels = [
        level.take(np.flatnonzero(level.high - level.low <= max_context))
        for level in _iter_levels(words, max_context)
    ]
    symbols = Symbols(*map(np.concatenate, zip(*levels, strict=True)))
    # Break ties in length by the highest level, then by the rightmost position.
    priority = (symbols.end - symbols.start).astype(np.int64) << 32 | np.arange(
        len(symbols.name)
    )
    best_idx = (
        _range_maxima(
            symbols.high - window, symbols.low, priority, len(words) - window + 1
        )
        & 0xFFFFFFFF
    )
    return symbols.name[best_idx], symbols.start[best_idx]


def _iter_levels(words: np.ndarray, max_context: int) -> Iterator[Symbols]:
    """Yield the words, then each level's new symbols, until the average symbol is `max_context` words long."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    yield symbols
    for level in range(math.ceil(math.log(max_context, 4 / 3))):
        symbols, run_idx = _compress_runs(symbols, words)
        yield symbols.take(run_idx)
        symbols, pair_idx = _compress_pairs(symbols, level)
        yield symbols.take(pair_idx)


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Merge each run of equal symbols into one. Return the next level and the indices of its new symbols."""
    name, start, end, low, high = symbols
    # One word is usually enough to show that a neighbor differs. Otherwise, include the neighbor's full context.
    first_words = words[start]
    last_words = words[end - 1]
    extended = symbols._replace(
        low=np.minimum(low, start - 1), high=np.maximum(high, end + 1)
    )
    _extend_context(
        extended, symbols, np.flatnonzero(first_words[:-1] == first_words[1:]), step=1
    )
    _extend_context(
        extended,
        symbols,
        np.flatnonzero(last_words[:-1] == last_words[1:]) + 1,
        step=-1,
    )
    merged, first_idx, lengths = _merge_symbols(extended, name[:-1] == name[1:])
    run_idx = np.flatnonzero(lengths > 1)
    merged.name[run_idx] = combine_hashes(
        name[first_idx[run_idx]], lengths[run_idx].astype(np.uint64)
    )
    return merged, run_idx


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair into one symbol. One bit of a symbol's name determines its side."""
    is_left = (symbols.name >> level % 64 & 1).astype(bool)
    # An unpaired symbol still depends on the neighbor it would have paired with, so extend its context.
    extended = symbols._replace(low=symbols.low.copy(), high=symbols.high.copy())
    _extend_context(
        extended, symbols, np.flatnonzero(is_left[:-1] & is_left[1:]), step=1
    )
    _extend_context(
        extended, symbols, np.flatnonzero(~is_left[:-1] & ~is_left[1:]) + 1, step=-1
    )
    merged, first_idx, lengths = _merge_symbols(extended, is_left[:-1] & ~is_left[1:])
    pair_idx = np.flatnonzero(lengths > 1)
    merged.name[pair_idx] = combine_hashes(
        symbols.name[first_idx[pair_idx]], symbols.name[first_idx[pair_idx] + 1]
    )
    return merged, pair_idx


def _extend_context(
    target: Symbols, symbols: Symbols, indices: np.ndarray, step: int
) -> None:
    """Extend the contexts of `target` at `indices`, in place, to cover those of the neighbors at offset `step`."""
    target.low[indices] = np.minimum(target.low[indices], symbols.low[indices + step])
    target.high[indices] = np.maximum(
        target.high[indices], symbols.high[indices + step]
    )


def _merge_symbols(
    symbols: Symbols, merge_with_next: np.ndarray
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """Return the merged symbols (still named after their first member), first-member indices and group sizes."""
    first_idx = np.flatnonzero(np.append(True, ~merge_with_next))
    lengths = np.diff(first_idx, append=len(symbols.name))
    merged = symbols.take(first_idx)._replace(end=symbols.end[first_idx + lengths - 1])
    trailing_idx = np.flatnonzero(merge_with_next) + 1
    group_idx = trailing_idx - np.arange(1, len(trailing_idx) + 1)
    np.minimum.at(merged.low, group_idx, symbols.low[trailing_idx])
    np.maximum.at(merged.high, group_idx, symbols.high[trailing_idx])
    return merged, first_idx, lengths


def _range_maxima(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, n_positions: int
) -> np.ndarray:
    """Return, for each position, the maximum value among the inclusive ranges [start, end] that cover it.

    Uses a reverse sparse table: each range is stored as two overlapping power-of-two ranges, which are
    then halved repeatedly down to single positions.
    """
    starts = np.maximum(starts, 0)
    ends = np.minimum(ends, n_positions - 1)
    is_nonempty = starts <= ends
    starts = starts[is_nonempty]
    ends = ends[is_nonempty]
    values = values[is_nonempty]
    levels = np.frexp(ends - starts + 1)[1].astype(np.int64) - 1
    table = np.zeros((levels.max() + 1, n_positions), np.int64)
    np.maximum.at(table.ravel(), levels * n_positions + starts, values)
    np.maximum.at(
        table.ravel(), levels * n_positions + ends + 1 - (1 << levels), values
    )
    for level in range(len(table) - 1, 0, -1):
        parent = table[level]
        child = table[level - 1]
        half = 1 << (level - 1)
        np.maximum(child, parent, out=child)
        np.maximum(child[half:], parent[:-half], out=child[half:])
    return table[0]
