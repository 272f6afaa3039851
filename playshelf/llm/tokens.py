"""Byte-level BPE tokens by the whole-token shortcut.

Many pre-tokens of a text are themselves a vocabulary entry. Before any text is read, every
vocabulary string is encoded alone; those that come out as their own single token are proven. Tasks
then look pre-tokens up among the proven strings, and run the merges only on the rest.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playshelf.functions.arrow import list_lengths, to_list_array
from playshelf.llm.corpus import with_struct_fields
from playshelf.llm.pre_tokens import PreTokenizer
from playshelf.llm.text import iter_text_chunks, lengths_to_offsets, to_utf8_buffers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A task forgets its merged pre-tokens once they take this much memory.
_MEMO_BYTES = 16 * 2**20

# Longer pre-tokens are left to the library, whose cost isn't quadratic in their length.
_MAX_BATCHED_BYTES = 256

# How a vocabulary spells bytes: visible Latin-1 characters as themselves, the others from U+0100 on.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = {
    byte: 256 + place for place, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add n_tokens, n_pre_tokens and n_whole_tokens (pre-tokens that needed no merging), without a shuffle.

    The count is that of the `tokenizers` library with no special tokens added; a special string
    inside a text is its one token. Every row is counted on its own, whatever its other columns
    hold. Null and empty texts have no tokens, long ones are counted in full, an empty table stays
    empty, and columns with the three names are replaced.
    """

    @F.arrow_udf("n_tokens bigint, n_pre_tokens bigint, n_whole_tokens bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in iter_text_chunks(batches):
            yield pa.StructArray.from_arrays(
                encoder.count(texts), ["n_tokens", "n_pre_tokens", "n_whole_tokens"]
            )

    return with_struct_fields(docs, count(F.make_valid_utf8("text")))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's merges and special strings, with the strings proven to encode as one token and their ids."""

    merges: BpeMerges
    special_strings: list[str]
    whole_strings: pa.Array
    whole_ids: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a `tokenizers` JSON file, by default from the folder TOKENIZER_DIR. Executors don't need the file."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = json.loads(file.read_bytes())
        _require_plain_byte_level_bpe(definition)
        merges = BpeMerges(definition)
        entries = definition["model"]["vocab"]
        unspell = {letter: byte for byte, letter in _BYTE_TO_CODE_POINT.items()}
        candidates = pa.array(
            [entry.translate(unspell).encode("latin-1") for entry in entries],
            pa.large_binary(),
        )
        ids = np.array(list(entries.values()), np.int32)
        alone = merges.apply(candidates)
        proven = (list_lengths(alone) == 1) & (
            pc.list_element(alone, 0).to_numpy() == ids
        )

        specials = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        whole_strings = pa.concat_arrays(
            [pa.array(list(specials), pa.large_binary()), candidates.filter(proven)]
        )
        return cls(
            merges,
            list(specials),
            whole_strings,
            np.array([*specials.values(), *ids[proven]], np.int32),
        )


class Encoder:
    """Encodes texts inside a task."""

    def __init__(self, vocabulary: Vocabulary):
        self._merges = vocabulary.merges
        self._splitter = PreTokenizer(vocabulary.special_strings)
        # The proven strings come first; merged pre-tokens are remembered behind them.
        self._n_whole = len(vocabulary.whole_ids)
        self._known = vocabulary.whole_strings
        self._known_ids = to_list_array(vocabulary.whole_ids[:, None])

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        """Per text, the number of tokens, of pre-tokens, and of pre-tokens that are a proven string."""
        entries, offsets = self._look_up(texts)
        n_tokens = lengths_to_offsets(list_lengths(self._known_ids)[entries])
        return [
            np.diff(n_tokens[offsets]),
            np.diff(offsets),
            np.diff(lengths_to_offsets(entries < self._n_whole)[offsets]),
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets between the texts."""
        entries, offsets = self._look_up(texts)
        ids = self._known_ids.take(entries)
        return ids.values.to_numpy(), lengths_to_offsets(list_lengths(ids))[offsets]

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each pre-token's place among the known strings, after merging those that are new."""
        if self._known.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            self._known, self._known_ids = (
                self._known[: self._n_whole],
                self._known_ids[: self._n_whole],
            )
        pre_tokens, offsets = self._splitter.split(texts)
        distinct = pre_tokens.cast(pa.large_binary()).dictionary_encode()
        entries = (
            pc.index_in(distinct.dictionary, self._known)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        is_new = entries < 0
        new = distinct.dictionary.filter(is_new)
        entries[is_new] = len(self._known) + np.arange(len(new))
        self._known = pa.concat_arrays([self._known, new])
        self._known_ids = pa.concat_arrays([self._known_ids, self._merges.apply(new)])
        return entries[distinct.indices.to_numpy()], offsets


class BpeMerges:
    """The merge rules of a BPE model, applied to many strings at once."""

    def __init__(self, definition: dict):
        entries = definition["model"]["vocab"]
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in definition["model"]["merges"]
        ]
        self._definition = json.dumps(definition)
        self._byte_ids = np.array(
            [entries[chr(byte).translate(_BYTE_TO_CODE_POINT)] for byte in range(256)],
            np.int32,
        )
        self._pairs = pd.Index(
            [entries[left] * 2**31 + entries[right] for left, right in rules], np.int64
        )
        self._results = np.array(
            [entries[left + right] for left, right in rules], np.int32
        )

    def apply(self, pieces: pa.Array) -> pa.ListArray:
        """The ids of each non-empty byte string.

        Strings with equally many symbols form a matrix. One step merges the best pair of every row,
        and the rows join those that were one symbol shorter from the start.
        """
        data, offsets = to_utf8_buffers(pieces)
        lengths = np.diff(offsets)
        long = np.flatnonzero(lengths > _MAX_BATCHED_BYTES)
        finished = [long]
        results = [
            pa.array(
                map(self._apply_to_one, pieces.take(long).to_pylist()),
                pa.list_(pa.int32()),
            )
        ]

        widest = lengths[lengths <= _MAX_BATCHED_BYTES].max(initial=0)
        rows, symbols = np.empty(0, np.int64), np.empty((0, widest), np.int32)
        ranks = np.empty((0, widest), np.uint32)
        for width in range(widest, 0, -1):
            joining = np.flatnonzero(lengths == width)
            fresh = self._byte_ids[data[offsets[joining, None] + np.arange(width)]]
            rows, symbols = np.append(rows, joining), np.vstack([symbols, fresh])
            ranks = np.vstack([ranks, self._ranks(fresh, np.arange(width)[None, :])])

            best = ranks.argmin(axis=1, keepdims=True)
            rule = np.take_along_axis(ranks, best, axis=1)
            going_on = rule[:, 0] < len(self._results)
            finished.append(rows[~going_on])
            results.append(to_list_array(symbols[~going_on]))

            stays = going_on[:, None] & (np.arange(width) != best + 1)
            rows, best = rows[going_on], best[going_on]
            symbols, ranks = (
                matrix[stays].reshape(len(rows), width - 1)
                for matrix in (symbols, ranks)
            )
            np.put_along_axis(symbols, best, self._results[rule[going_on]], axis=1)
            changed = np.hstack([np.maximum(best - 1, 0), best])
            np.put_along_axis(ranks, changed, self._ranks(symbols, changed), axis=1)
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(finished)))

    def _ranks(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The rank of the rule for the pair that starts at each place; the largest uint32 if there is none."""
        padded = np.pad(symbols, ((0, 0), (0, 1)), constant_values=2**31 - 1)
        left, right = (
            np.take_along_axis(padded, places + step, axis=1) for step in (0, 1)
        )
        pairs = left.astype(np.int64) * 2**31 + right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _apply_to_one(self, piece: bytes) -> list[int]:
        return [
            token.id
            for token in self._library_model.tokenize(
                piece.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
        ]

    @cached_property
    def _library_model(self):
        return Tokenizer.from_str(self._definition).model


def _require_plain_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    is_byte_level_bpe = (
        model.get("type", "BPE") == "BPE" and splitter.get("type") == "ByteLevel"
    )
    extras = [
        definition["normalizer"],
        model.get("dropout"),
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
        *(
            token[option]
            for token in definition["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if not is_byte_level_bpe or any(extras):
        raise ValueError(
            "the shortcut needs byte-level BPE with the standard split pattern and no normalizer"
        )
