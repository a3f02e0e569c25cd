"""An exact Jaccard self-join on word shingles, as a blocked product of the incidence matrix with its transpose.

Identical texts are deduplicated into one matrix row. Rows that share a rare shingle are assigned to the *block*
of that shingle's *leader* (a representative text). Prefix filtering guarantees that every similar pair shares
a block. Each block's product is computed in *tiles* of bounded size. A tile accumulates overlap counts, discards
pairs below the minimum overlap for their set sizes, and emits a spanning forest instead of individual pairs.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from comove.llm.arrays import to_numpy_columns, lengths_to_offsets, concat_ranges
from comove.llm.batches import configure_arrow_batch_size
from comove.llm.columns import (
    has_words,
    id_to_rank,
    unused_column_prefix,
    text_digest,
    text_or_empty,
    select_with_results,
)
from comove.llm.components import label_connected_components, find_component_roots
from comove.llm.joins import SkewSpec, lookup_join, salted_join
from comove.llm.scratch import ScratchDirectory
from comove.llm.shingles import row_block, find_shared_shingles
from comove.runtime import materialize

# When sizing tiles, a text counts as one row per this many shingles.
_SHINGLES_PER_ROW = 1024
# A column that contributes to more output cells than this is multiplied as part of a dense panel.
_SPARSE_CELLS = 16
_PANEL_COLUMNS = 4096


class SimilarityOptions(NamedTuple):
    """Options for near-duplicate text matching.

    Texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.
    Each side of a tile holds about ``tile_rows`` texts; this setting does not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    tile_rows: int = 256

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityOptions = SimilarityOptions(),
    count_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component.

    A-Z are lower-cased first. A text shorter than the shingle width forms one shingle. A null or wordless text
    has no shingles and no links. Every row counts as a document, even with a duplicate or null id;
    ``component_id`` is null if every id in the component is null. The threshold is inclusive.

    ``count_links`` adds ``n_links``, the number of other directly linked rows. This requires comparing every
    pair in a group of near duplicates, whereas clustering alone skips pairs already known to be connected.
    """
    clusters = _cluster_distinct_texts(docs, similarity, count_links)
    joined, matched = lookup_join(
        docs, clusters, SkewSpec("copies", "doc_id"), digest=text_digest()
    )
    component_id = when(matched.n_shingles > 0, matched.component_id).otherwise(
        col("doc_id").cast("long")
    )
    link_columns = (
        {"n_links": when(matched.n_shingles > 0, matched.n_links).otherwise(0)}
        if count_links
        else {}
    )
    return select_with_results(
        joined,
        docs,
        n_shingles=matched.n_shingles,
        component_id=component_id,
        **link_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each cluster found by ``cluster_near_duplicates``.

    Ties on id are broken by text digest. Rows with the same id and text are deduplicated.
    """
    join_keys = {"digest": text_digest(), "rank": id_to_rank("doc_id")}
    representatives = (
        _cluster_distinct_texts(docs, similarity, False)
        .filter("leads")
        .select(*join_keys, "leads")
    )
    joined, matched = lookup_join(docs, representatives, **join_keys)
    retained = joined.filter(matched.leads | ~has_words())
    return select_with_results(
        retained.dropDuplicates(
            [unused_column_prefix(docs) + name for name in join_keys]
        ),
        docs,
    )


def _cluster_distinct_texts(
    docs: DataFrame, similarity: SimilarityOptions, count_links: bool
) -> DataFrame:
    """Return the cluster assignment of each distinct text, keyed by ``digest``."""
    if similarity.width < 1 or not 0 < similarity.threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    configure_arrow_batch_size(docs.sparkSession)
    with ScratchDirectory(docs.sparkSession, "jaccard") as scratch:
        texts = scratch.table(_deduplicate_texts(docs))
        texts = scratch.table(
            find_shared_shingles(texts, similarity.width, similarity.ratio)
        )
        shingle_sets = texts.filter("prefix > 0")

        members = _build_candidate_blocks(shingle_sets, scratch)
        connected = (
            members.filter(lit(False))
            if count_links
            else _find_leader_connected_members(members, shingle_sets, similarity)
        )
        connected = connected.select("leader", "node")
        edges = materialize(
            _multiply(
                _assign_tiles(members, connected, similarity), shingle_sets, similarity
            )
        )

        nodes = texts.select(
            "node", "digest", "rank", "copies", col("size").alias("n_shingles")
        )
        clusters = label_connected_components(
            nodes, edges.select("node", "root").union(connected)
        )
        if count_links:
            clusters = clusters.join(
                edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            clusters = clusters.withColumn(
                "n_links", coalesce("links", lit(0)) + col("copies") - 1
            )
        return materialize(clusters.drop("node", "links"))


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    return (
        docs.select(
            text_digest().alias("digest"),
            id_to_rank("doc_id").alias("rank"),
            text_or_empty().alias("text"),
        )
        .groupBy("digest")
        .agg(
            F.min("rank").alias("rank"),
            count("*").alias("copies"),
            first("text").alias("text"),
        )
        .withColumns(
            {"node": monotonically_increasing_id(), "bytes": octet_length("text")}
        )
        .withColumn("row_block", row_block(col("node"), col("bytes")))
    )


def _build_candidate_blocks(
    shingle_sets: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return block memberships as ``leader``, ``node`` and the node's ``weight`` for tile sizing.

    Among the texts that share a prefix shingle, the leader is the one with the fewest unshared shingles. In a
    group of near duplicates that is the original, so most of their shingles map to the same block.
    """
    shared_count = F.size("shingles")
    postings = scratch.table(
        shingle_sets.select(
            "node",
            (col("size") - shared_count).alias("own"),
            ceil(shared_count / _SHINGLES_PER_ROW).alias("weight"),
            F.slice("shingles", 1, col("prefix")).alias("shingle"),
        ).withColumn("shingle", explode("shingle"))
    )
    leader = F.min(struct("own", "node")).node.alias("leader")
    leaders = postings.groupBy("shingle").agg(leader, count("*").alias("texts"))
    joined = salted_join(
        postings,
        materialize(leaders.filter("texts > 1")),
        ["shingle"],
        SkewSpec("texts", "node"),
    )
    return materialize(joined.select("leader", "node", "weight").distinct())


def _partition_count(weight: Column, similarity: SimilarityOptions) -> Column:
    return ceil(coalesce(F.sum(weight), lit(0)) / similarity.tile_rows)


def _partition_id(parts: str) -> Column:
    return pmod(xxhash64("node"), col(parts))


def _with_partition_counts(
    members: DataFrame, condition: str, **parts: Column
) -> DataFrame:
    """Add the per-block partition counts in ``parts`` to ``members``, keeping blocks that satisfy ``condition``."""
    blocks = members.groupBy("leader").agg(
        count("*").alias("members"), *(n.alias(name) for name, n in parts.items())
    )
    return salted_join(
        members,
        materialize(blocks.filter(condition)),
        ["leader"],
        SkewSpec("members", "node"),
    )


def _find_leader_connected_members(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Return the members of large blocks that are connected to their leader within a single partition.

    This needs only one tile per partition, and leaves few near duplicates for the full pairwise comparison.
    """
    large_blocks = _with_partition_counts(
        members, "parts > 1", parts=_partition_count(col("weight"), similarity)
    )
    leader_parts = when(
        col("node") == col("leader"), sequence(lit(0), col("parts") - 1)
    )
    part = col("part")
    tiles = large_blocks.withColumn(
        "part", explode(leader_parts.otherwise(array(_partition_id("parts"))))
    )
    tiles = tiles.select("leader", "node", part, part.alias("low"), part.alias("high"))
    return materialize(
        _multiply(tiles, shingle_sets, similarity)
        .filter("root = leader")
        .select("leader", "node")
        .distinct()
    )


def _assign_tiles(
    members: DataFrame, connected: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Assign each member a partition (``part``) of its block, and emit one row per (``low``, ``high``) tile it is in.

    Unresolved members, not yet connected to the leader, take the first partitions and are compared with all
    partitions. Members in ``connected`` do not need to be compared with each other.
    """
    members = members.join(
        connected.withColumn("attached", lit(True)), ["leader", "node"], "left"
    )
    is_unresolved = col("attached").isNull()
    weight = col("weight")
    unresolved_parts, connected_parts = (
        _partition_count(when(condition, weight), similarity)
        for condition in (is_unresolved, ~is_unresolved)
    )
    part = when(is_unresolved, _partition_id("loose_parts")).otherwise(
        col("loose_parts") + _partition_id("attached_parts")
    )
    tile_count = col("loose_parts") + when(
        is_unresolved, col("attached_parts")
    ).otherwise(0)
    return (
        _with_partition_counts(
            members,
            "loose_parts > 0",
            loose_parts=unresolved_parts,
            attached_parts=connected_parts,
        )
        .select(
            "leader",
            "node",
            part.alias("part"),
            explode(sequence(lit(0), tile_count - 1)).alias("other"),
        )
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
    )


def _multiply(
    tiles: DataFrame, shingle_sets: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Compare the texts in each tile and return each linked ``node`` with its spanning tree ``root``.

    ``links`` is the number of linked rows counted in that tile.
    """
    tiles_by_node = tiles.groupBy("node").agg(
        collect_list(struct("leader", "part", "low", "high")).alias("tiles"),
        collect_set("leader").alias("leaders"),
    )
    rows = shingle_sets.join(tiles_by_node, "node").select(
        "node", "size", "copies", "shingles", "leaders", inline("tiles")
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        return _cluster_tile(tile, similarity.ratio)

    return rows.groupBy("leader", "low", "high").applyInArrow(
        process_tile, "leader long, node long, root long, links long"
    )


def _cluster_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    # Sort the leader first so that it becomes the root of its component.
    tile = tile.take(pc.sort_indices(pc.not_equal(tile["node"], tile["leader"])))
    leader, node, size, copies, part = to_numpy_columns(
        tile, "leader", "node", "size", "copies", "part"
    )
    left, right = (
        np.flatnonzero(part == tile[side][0].as_py()) for side in ("low", "high")
    )

    overlap = overlap_counts(tile["shingles"].take(left), tile["shingles"].take(right))
    is_linked = (
        overlap * threshold.denominator
        >= (size[left, None] + size[right] - overlap) * threshold.numerator
    )
    is_linked &= (part[left, None] != part[right]) | (left[:, None] < right)
    rows, columns = np.nonzero(is_linked)
    roots = find_component_roots(len(node), left[rows], right[columns])

    # To avoid double counting, count a pair only in the shared block with the smallest leader.
    leaders = tile["leaders"]
    is_counted = is_linked & (
        overlap_counts(leaders.take(left), leaders.take(right), below=leader[0]) == 0
    )
    link_counts = np.zeros(len(node), np.int64)
    link_counts[left] += is_counted @ copies[right]
    link_counts[right] += copies[left] @ is_counted
    edges = pa.table(
        {"leader": leader, "node": node, "root": node[roots], "links": link_counts}
    )
    return edges.filter(np.bincount(roots)[roots] > 1)


def overlap_counts(
    left: pa.ChunkedArray, right: pa.ChunkedArray, below: int | None = None
) -> np.ndarray:
    """Return the intersection size of every left and right set, counting only elements less than ``below`` if given.

    This is a column-wise sparse matrix product. Sparse columns increment their few output cells directly, and
    dense columns are grouped into panels and multiplied with BLAS.
    """
    rows = [pc.list_parent_indices(sets).to_numpy() for sets in (left, right)]
    elements = np.concatenate(
        [pc.list_flatten(sets).to_numpy() for sets in (left, right)]
    )
    unique_elements, element_indices = np.unique(elements, return_inverse=True)
    columns = np.split(element_indices, [len(rows[0])])
    frequencies = [
        np.bincount(side, minlength=len(unique_elements)) for side in columns
    ]
    cell_counts = (
        frequencies[0]
        * frequencies[1]
        * (True if below is None else unique_elements < below)
    )

    is_sparse = (cell_counts > 0) & (cell_counts <= _SPARSE_CELLS)
    (left_rows, left_columns), (right_rows, right_columns) = (
        (row[is_sparse[column]], column[is_sparse[column]])
        for row, column in zip(rows, columns)
    )
    match_counts = frequencies[1][left_columns]
    matched_rows = right_rows[np.argsort(right_columns)][
        concat_ranges(
            lengths_to_offsets(frequencies[1] * is_sparse)[left_columns], match_counts
        )
    ]
    counts = np.bincount(
        np.repeat(left_rows, match_counts) * len(right) + matched_rows,
        minlength=len(left) * len(right),
    )
    counts = counts.reshape(len(left), len(right))

    is_dense = cell_counts > _SPARSE_CELLS
    dense_index = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    dense_count = is_dense.sum()
    for start in range(0, dense_count, _PANEL_COLUMNS):
        width = min(_PANEL_COLUMNS, dense_count - start)
        sides = zip((left, right), rows, columns)
        left_panel, right_panel = (
            _build_dense_panel(len(sets), width, row, dense_index[column] - start)
            for sets, row, column in sides
        )
        counts += (left_panel @ right_panel.T).astype(np.int64)
    return counts


def _build_dense_panel(
    height: int, width: int, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    panel = np.zeros((height, width), np.float32)
    in_bounds = (columns >= 0) & (columns < width)
    panel[rows[in_bounds], columns[in_bounds]] = 1
    return panel
