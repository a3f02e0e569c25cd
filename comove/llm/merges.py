"""Byte-level BPE: vocabulary tables, the merge algorithm and the lookahead it requires."""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from comove.llm.arrays import flatten_bytes, lengths_to_offsets, pack_binary

TOKEN_ID_DTYPE = "<u4"
# Pieces up to this many bytes are processed in a vectorised batch, as rows of a matrix.
_SHORT_PIECE_LENGTH = 48


class MergeTable:
    """A byte-level BPE vocabulary and its merge rules.

    ``tokens`` holds the bytes of each token id, ``merges`` lists token pairs in priority order, and
    ``specials`` maps special tokens to their ids.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[bytes, bytes]],
        specials: Mapping[bytes, int],
    ) -> None:
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        self.specials = dict(specials)
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(token) for token in tokens], np.int32)
        self.lookahead = compute_lookahead_bytes(merges)
        self._byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            np.int64,
        )
        self._merged = np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        )

    @classmethod
    def from_file(cls, path: str) -> MergeTable:
        """Load a JSON file from the ``tokenizers`` library, ignoring its truncation and padding settings."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported += map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
        unsupported += [
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ]
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        # The file stores printable bytes as is, and escapes space and all other bytes as code points from 256 up.
        escaped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(escaped_bytes, 256))
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in model["vocab"]
        }
        specials = {token["content"].encode(): token["id"] for token in added_tokens}
        id_to_token = {
            token_id: token_bytes[token] for token, token_id in model["vocab"].items()
        }
        id_to_token |= {token_id: text for text, token_id in specials.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        return cls(
            tokens,
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
            specials,
        )

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece as packed token ids. Merges apply in priority order, leftmost first on ties."""
        data, offsets = flatten_bytes(pieces)
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        results = self._merge_short(symbols, offsets[:-1], lengths)
        for piece in np.flatnonzero(lengths > _SHORT_PIECE_LENGTH):
            ids = self._merge_long(
                symbols[offsets[piece] : offsets[piece + 1]].tolist()
            )
            results.append((np.array([piece]), np.array([ids])))

        token_counts = np.zeros(len(pieces), np.int64)
        for rows, ids in results:
            token_counts[rows] = ids.shape[1]
        token_offsets = lengths_to_offsets(token_counts)
        merged = np.empty(token_offsets[-1], TOKEN_ID_DTYPE)
        for rows, ids in results:
            merged[token_offsets[rows, None] + np.arange(ids.shape[1])] = ids
        return pack_binary(merged, token_offsets)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the maximum uint32 value for pairs with no merge rule."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Encode short pieces in batches of equal length, longest first.

        Each step applies one merge per piece and moves the piece to the next shorter batch, until no merge applies.
        """
        results = []
        max_width = lengths[lengths <= _SHORT_PIECE_LENGTH].max(initial=1)
        pieces, ids, ranks = (
            np.zeros(0, int),
            np.zeros((0, max_width), np.int32),
            np.zeros((0, max_width - 1), np.uint32),
        )
        for width in range(max_width, 0, -1):
            new_pieces = np.flatnonzero(lengths == width)
            new_ids = symbols[starts[new_pieces, None] + np.arange(width)]
            pieces, ids = np.concatenate([pieces, new_pieces]), np.concatenate(
                [ids, new_ids]
            )
            if width == 1:
                break
            ranks = np.concatenate(
                [ranks, self._ranks(new_ids[:, :-1], new_ids[:, 1:])]
            )
            merge_pos = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = best_rank < len(self._merged)
            results.append((pieces[~can_merge], ids[~can_merge]))

            pieces, ids, ranks, merge_pos, best_rank = (
                state[can_merge] for state in (pieces, ids, ranks, merge_pos, best_rank)
            )
            before_merge = np.arange(width - 1) < merge_pos[:, None]
            ids = np.where(before_merge, ids[:, :-1], ids[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            ids[np.arange(len(merge_pos)), merge_pos] = self._merged[best_rank]
            for pair_pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                ranks[rows, pair_pos[rows]] = self._ranks(
                    ids[rows, pair_pos[rows]], ids[rows, pair_pos[rows] + 1]
                )
        return [*results, (pieces, ids)]

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair, 2**32): rank for rank, pair in enumerate(self._pairs.tolist())
        }

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Encode one piece using a doubly linked list of tokens and a min-heap of candidate merges."""
        ids = [None, *symbols, None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap: list[tuple[int, int]] = []

        def rank_at(position: int) -> int | None:
            return self._rank_of.get((ids[position], ids[next_pos[position]]))

        def push_candidate(position: int) -> None:
            if (rank := rank_at(position)) is not None:
                heapq.heappush(heap, (rank, position))

        for position in range(1, len(symbols)):
            push_candidate(position)
        while heap:
            rank, left = heapq.heappop(heap)
            if rank_at(left) == rank:
                right = next_pos[left]
                ids[left], ids[right] = int(self._merged[rank]), None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [token for token in ids if token is not None]


def compute_lookahead_bytes(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return the number of bytes that must follow a token to guarantee that further input cannot change it.

    The effect of new input propagates left by one token per merge, and only through merges of decreasing
    priority (Berglund and van der Merwe, 2023). ``lookahead`` tracks how far from the end of the input a token
    can start and still change, given the merges so far. This requires every merge that produces a token to
    precede any merge that uses it.
    """
    lookahead: dict[bytes, int] = {}
    used_tokens: set[bytes] = set()
    for left, right in merges:
        merged = left + right
        if merged in used_tokens:
            raise ValueError(f"the merges use {merged!r} before making it")
        used_tokens.update((left, right))
        lookahead[left] = max(
            lookahead.get(left, 0), len(left) + lookahead.get(right, 0)
        )
        lookahead[merged] = max(lookahead.get(merged, 0), lookahead[left])
    return max(lookahead.values(), default=0)
