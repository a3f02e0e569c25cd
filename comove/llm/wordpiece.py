"""Count greedy WordPiece tokens with a linear-time automaton (LinMaxMatch; Song et al., 2021).

The vocabulary is a trie over UTF-8 bytes. When a node has no transition for the next byte, its failure link
gives the state to resume from after popping the longest matching pieces. Each node stores its number of
failure pops, so matching never backtracks or materializes a piece.
"""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from comove.llm.arrays import (
    count_per_segment,
    flatten_bytes,
    lengths_to_offsets,
    make_struct_array,
)
from comove.llm.batches import configure_arrow_batch_size
from comove.llm.columns import select_with_results
from comove.llm.words import WordSpans

# The two trie roots, the accepting state (the word ends on a piece boundary), and the dead state.
_WORD_START = 0
_INSIDE_WORD = 1
_ACCEPTED = 2
_DEAD = -1
_END_OF_WORD = 256
_ALPHABET_SIZE = 257
# With this few words remaining, a scalar loop is faster than vectorized transitions.
_SMALL_BATCH_WORDS = 64


class WordPieceAutomaton:
    """A LinMaxMatch automaton built from word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> None:
        pieces = {(_WORD_START, piece.encode()) for piece in initial_pieces}
        pieces |= {(_INSIDE_WORD, piece.encode()) for piece in continuation_pieces}
        prefixes = {
            (end, root, piece[:end])
            for root, piece in pieces
            for end in range(1, len(piece) + 1)
        }
        nodes = {(_WORD_START, b""): _WORD_START, (_INSIDE_WORD, b""): _INSIDE_WORD}
        self._edges = {_INSIDE_WORD * _ALPHABET_SIZE + _END_OF_WORD: _ACCEPTED}
        self._links, self._pops = [_DEAD] * 3, [0] * 3
        for _, root, prefix in sorted(prefixes):
            parent = nodes[root, prefix[:-1]]
            byte = prefix[-1]
            if (root, prefix) in pieces:
                failure_link, failure_pops = _INSIDE_WORD, 1
            else:
                failure_link, failure_pops = self._walk(
                    self._links[parent], self._pops[parent], [byte]
                )
            nodes[root, prefix] = self._edges[parent * _ALPHABET_SIZE + byte] = len(
                self._links
            )
            self._links.append(failure_link)
            self._pops.append(failure_pops)

    @classmethod
    def from_file(cls, path: str) -> WordPieceAutomaton:
        """Load a SentencePiece ``.model``, or a text file with one piece per line and ``##`` before continuations."""
        if path.endswith(".model"):
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            special_token_checks = (model.is_byte, model.is_control, model.is_unknown)
            pieces = [
                model.id_to_piece(i)
                for i in range(len(model))
                if not any(check(i) for check in special_token_checks)
            ]
            return cls(
                (p[1:] for p in pieces if p.startswith("▁")),
                (p for p in pieces if not p.startswith("▁")),
            )
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        return cls(pieces, (piece[2:] for piece in pieces if piece.startswith("##")))

    def count_pieces(self, words: pa.Array) -> np.ndarray:
        """Return the number of pieces in each word, or 0 if greedy matching fails. Vectorized across words."""
        data, offsets = flatten_bytes(words)
        data = np.append(data, np.int16(_END_OF_WORD))
        edges = pd.Index(list(self._edges))
        targets = np.array(list(self._edges.values()))
        failure_links = np.array(self._links)
        failure_pops = np.array(self._pops)

        counts = np.zeros(len(words), np.int64)
        word_idx, position, end = np.arange(len(words)), offsets[:-1], offsets[1:]
        node, n_pieces = np.full(len(words), _WORD_START), np.zeros(
            len(words), np.int64
        )
        while len(word_idx) > _SMALL_BATCH_WORDS:
            edge_idx = edges.get_indexer(
                node * _ALPHABET_SIZE
                + np.where(position < end, data[position], _END_OF_WORD)
            )
            is_mismatch = edge_idx < 0
            n_pieces, position = (
                n_pieces + is_mismatch * failure_pops[node],
                position + ~is_mismatch,
            )
            node = np.where(is_mismatch, failure_links[node], targets[edge_idx])
            is_accepted = node == _ACCEPTED
            counts[word_idx[is_accepted]] = n_pieces[is_accepted]
            active_idx = np.flatnonzero(~is_accepted & (node != _DEAD))
            word_idx, position, end, node, n_pieces = (
                state[active_idx] for state in (word_idx, position, end, node, n_pieces)
            )
        for i in range(len(word_idx)):
            symbols = [*data[position[i] : end[i]].tolist(), _END_OF_WORD]
            final_node, total = self._walk(int(node[i]), int(n_pieces[i]), symbols)
            counts[word_idx[i]] = total if final_node == _ACCEPTED else 0
        return counts

    def _walk(
        self, node: int, n_pieces: int, symbols: Iterable[int]
    ) -> tuple[int, int]:
        for symbol in symbols:
            while (
                next_node := self._edges.get(node * _ALPHABET_SIZE + symbol)
            ) is None:
                if node == _DEAD:
                    return _DEAD, 0
                node, n_pieces = self._links[node], n_pieces + self._pops[node]
            node = next_node
        return node, n_pieces


def count_tokens(docs: DataFrame, automaton: WordPieceAutomaton) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``. No shuffle is required.

    Words are tokenized by greedy longest match, with no normalization or length limit. A word that cannot be
    tokenized counts as one unknown token. Null and empty texts have counts of 0.
    """
    configure_arrow_batch_size(docs.sparkSession)

    @arrow_udf("n_words long, n_tokens long, n_unknown long")
    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        words = WordSpans(texts)
        word_ids, distinct_words = words.numbered()
        piece_counts = automaton.count_pieces(distinct_words)[word_ids]
        token_counts = np.diff(
            lengths_to_offsets(np.maximum(piece_counts, 1))[words.first]
        )
        return make_struct_array(
            n_words=words.counts,
            n_tokens=token_counts,
            n_unknown=count_per_segment(piece_counts == 0, words.first),
        )

    counts = count_batch_tokens("text")
    return select_with_results(
        docs,
        docs,
        n_words=counts.n_words,
        n_tokens=counts.n_tokens,
        n_unknown=counts.n_unknown,
    )
