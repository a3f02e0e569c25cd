"""Split a batch of texts into words and hash them directly on UTF-8 bytes, without creating Python strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from comove.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    splitmix64,
)

# 2**64 divided by the golden ratio: an odd multiplier with well-distributed bits.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordSpans:
    """Byte offsets of the words in a batch of texts, split on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``first[t]:first[t + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data, self.bounds = flatten_bytes(texts)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        padded = np.pad(self.in_word, 1)
        is_boundary = padded[1:] != padded[:-1]
        is_boundary[self.bounds] = True
        self.starts = np.flatnonzero(is_boundary & padded[1:])
        self.ends = np.flatnonzero(is_boundary & padded[:-1])
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning a batch-local id per word and the dictionary of distinct words."""
        encoded = pack_binary(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each ``width``-word window that fits in a text, and the count per text."""
        windows_per_text = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.first[:-1], windows_per_text), windows_per_text

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word. Hashes are stable across batches."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            uint64_view[self.starts[word_idx] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            splitmix64(chunks + chunk_offsets.view(np.uint64) * _GOLDEN_GAMMA),
        )
        return splitmix64(hashes + lengths.view(np.uint64))


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a signed 64-bit hash for each n-gram of ``width`` consecutive words."""
    n_ngrams = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_ngrams, np.uint64)
    for shift in range(width):
        hashes *= _GOLDEN_GAMMA
        hashes += word_hashes[shift : shift + n_ngrams]
    return splitmix64(hashes).view(np.int64)
