"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.frames import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two\twords\n",
    "no\u00a0break and\u2003em\u0085space\x1cstay\x00inside",
    "Ünïcödé 日本語のテキスト 🙂🙂 İstanbul ẞ",
    "x" * 70_000,
]
# Internal column names used by the operators, plus names that need escaping.
CONFLICTING_COLUMN_NAMES = "_ __rank _group _digest rank node row side cell piece wave leader spans bytes own col a.b `c`".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words, three sentences per line."""
    syllables = "ba de ki lo mu na pe ri so tu va we xi yo zé".split()
    words = []
    for position in range(1, num_words + 1):
        separator = (
            ".\n"
            if position % 36 == 0
            else ". " if position % 12 == 0 or position == num_words else " "
        )
        words.append("".join(rng.choices(syllables, k=rng.randint(2, 3))) + separator)
    return "".join(words).rstrip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = split_words(text)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) rows, with a ``place`` index and all conflicting columns."""
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    return with_conflicting_columns(
        create_df(
            spark, "place int, doc_id long, text string", indexed_rows
        ).repartition(3, "place")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def in_order(result_df: DataFrame) -> list[dict]:
    """Collect rows sorted by ``place`` and assert that the conflicting columns were preserved."""
    rows = sorted(result_df.toArrow().to_pylist(), key=lambda row: row["place"])
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def reference_connected_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Return each row's degree and the smallest id in its connected component."""
    nodes = range(len(ids))
    neighbours = [
        {other for other in nodes if other != node and has_edge(node, other)}
        for node in nodes
    ]
    component_ids = {}
    for node in nodes:
        if node not in component_ids:
            visited, frontier = {node}, {node}
            while (
                frontier := set().union(*(neighbours[member] for member in frontier))
                - visited
            ):
                visited |= frontier
            component_ids |= dict.fromkeys(
                visited,
                min((ids[m] for m in visited if ids[m] is not None), default=None),
            )
    return [(len(neighbours[node]), component_ids[node]) for node in nodes]


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_jaccard_clusters(
    rows: Sequence[tuple], width: int, threshold_pct: int
) -> list[tuple[int, int | None]]:
    shingle_sets = [shingles(text, width) for _, text in rows]

    def is_similar(i: int, j: int) -> bool:
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    return reference_connected_components([doc_id for doc_id, _ in rows], is_similar)


def reference_substring_dedup(rows: Sequence[tuple], window: int) -> list[list[str]]:
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, words in sorted(ranked_docs):
        for start in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(tuple(words[start : start + window]), rank)
    deduplicated_docs = []
    for rank, words in ranked_docs:
        duplicate_starts = (
            s
            for s in range(len(words) - window + 1)
            if min_rank_by_ngram[tuple(words[s : s + window])] < rank
        )
        removed_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + window)
        }
        deduplicated_docs.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated_docs
