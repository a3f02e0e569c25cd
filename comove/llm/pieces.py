"""Byte-level BPE pre-tokenization: find the boundaries that merges never cross.

A pre-token is a contraction, a run of letters, numbers or symbols with an optional leading space, or a
run of whitespace. Each boundary depends only on a few characters on either side, so a stream can be
processed in chunks.
"""

from __future__ import annotations

import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_UNSEEN, _LETTER, _NUMBER, _MARK, _SPACE = range(5)
# Contraction suffixes that, together with the leading apostrophe, form their own pre-token.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_CONTEXT_BYTES = 32


class PreTokenizer:
    def __init__(self) -> None:
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        self._learn(np.arange(0x80))

    def starts(
        self, data: np.ndarray, boundaries: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        """Return pre-token start offsets within ``data[low:high]``, given the sorted UTF-8 text ``boundaries``."""
        context_start = _character_start(data, max(low - _CONTEXT_BYTES, 0))
        context_end = _character_start(data, min(high + _CONTEXT_BYTES, len(data)))
        text = np.pad(data[context_start:context_end], (0, 4))
        char_classes = self._kinds_of(text)
        is_boundary = np.zeros(len(text), bool)
        is_boundary[
            boundaries[
                np.searchsorted(boundaries, context_start) : np.searchsorted(
                    boundaries, context_end, "right"
                )
            ]
            - context_start
        ] = True
        is_start = is_boundary.copy()
        is_start[1:] |= char_classes[1:] != char_classes[:-1]

        # Split the last character off a whitespace run. If it is a plain space, it prefixes the next pre-token.
        is_whitespace = char_classes == _SPACE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:]
        )
        is_start[last_whitespace + 1] = text[last_whitespace] != 0x20
        for _ in range(2):
            last_whitespace -= text[last_whitespace] & 0xC0 == 0x80
        is_start[last_whitespace] = True

        apostrophes = np.flatnonzero((text == ord("'")) & is_start)
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[
                    (text[matches + offset] == byte) & ~is_boundary[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return np.flatnonzero(is_start[low - context_start : high - context_start])

    def _kinds_of(self, text: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        char_classes = self._kinds[text]
        non_ascii = np.flatnonzero(text >= 0x80)
        code_points = np.frombuffer(
            text[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn(np.unique(code_points[self._kinds[code_points] == _UNSEEN]))
        char_classes[non_ascii] = np.repeat(
            self._kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes

    def _learn(self, code_points: np.ndarray) -> None:
        """Classify and cache code points by probing ``tokenizers``, so classes match its Unicode version."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        prefixes = {_LETTER: "a", _NUMBER: "1", _MARK: "!"}
        for code_point in code_points.tolist():
            matches = (
                char_class
                for char_class, prefix in prefixes.items()
                if len(pre_tokenize(prefix + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)


def _character_start(data: np.ndarray, position: int) -> int:
    while position < len(data) and data[position] & 0xC0 == 0x80:
        position += 1
    return position
