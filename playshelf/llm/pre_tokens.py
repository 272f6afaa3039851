"""Cutting texts into the pieces within which byte-level BPE merges."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from playshelf.llm.text import from_utf8_buffers, to_utf8_buffers

# Character classes and contraction suffixes of the byte-level split pattern.
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    """The split pattern of byte-level BPE, applied to many texts at once.

    A pre-token is a special string, a contraction, or a run of one character class. The last
    character of white space before other text stands alone, or joins that text if it is a space.
    """

    def __init__(self, special_tokens: list[str]):
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._specials = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._pattern = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._classes: dict[int, int] = {}
        self._byte_classes = np.array(
            [self._class_of(byte % 128) for byte in range(256)], np.uint8
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens and the offsets of each text into it."""
        data, text_offsets = to_utf8_buffers(texts)
        view = data.data
        bounds = pairwise(text_offsets.tolist())
        special_spans = [
            match.span()
            for start, end in bounds
            for match in self._specials.finditer(view, start, end)
        ]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_offsets] = True
        is_hard_boundary[np.array(special_spans, np.int64).ravel()] = True

        classes = self._classify(data)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= classes[:-1] != classes[1:]
        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_hard_boundary[1:-1]
        )
        is_boundary[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
        while (is_continuation_byte := data[last_spaces] >> 6 == 0b10).any():
            last_spaces -= is_continuation_byte
        is_boundary[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[data[matches + offset] == letter]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        token_offsets = np.flatnonzero(is_boundary)
        return from_utf8_buffers(data, token_offsets), np.searchsorted(
            token_offsets, text_offsets
        )

    def _classify(self, data: np.ndarray) -> np.ndarray:
        """Return the character class for each UTF-8 byte."""
        classes = self._byte_classes.take(data)
        non_ascii = np.flatnonzero(data >= 128)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        distinct, inverse = np.unique(code_points, return_inverse=True)
        char_idx = np.cumsum(data[non_ascii] >> 6 == 0b11) - 1
        classes[non_ascii] = np.array(
            [self._class_of(cp) for cp in distinct.tolist()], np.uint8
        )[inverse[char_idx]]
        return classes

    def _class_of(self, code_point: int) -> int:
        """Classify a code point by probing the `tokenizers` pattern, so the result matches its Unicode version."""
        if code_point not in self._classes:
            samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
            splits = {
                kind: self._pattern.pre_tokenize_str(char + chr(code_point))
                for kind, char in samples.items()
            }
            self._classes[code_point] = next(
                (kind for kind in samples if len(splits[kind]) == 1), _SPACE
            )
        return self._classes[code_point]
