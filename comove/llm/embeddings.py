"""Near-duplicate detection for embeddings, using an inverted file index with product quantisation (IVF-PQ).

Identical vectors are deduplicated first. Each distinct vector is encoded as a member of one inverted list.
It also probes the higher-numbered lists whose boundary is nearby (as a "visitor"), so a candidate pair is
compared only once, in the higher-numbered of its two lists.
Members and visitors query a list's members in tiles of bounded size. Within a tile, distance table lookups
prune pairs that are too far apart even allowing for quantisation error, and the remaining candidates are
verified by exact cosine similarity. Tiles emit link counts and spanning forests, never individual pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from comove.llm.arrays import (
    lists,
    to_numpy_columns,
    lengths_to_offsets,
    segment_ids,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from comove.llm.batches import configure_arrow_batch_size
from comove.llm.columns import id_to_rank, select_with_results
from comove.llm.components import label_connected_components, find_component_roots
from comove.llm.joins import SkewSpec, lookup_join, salted_join
from comove.llm.quantiser import Quantiser, padded_width
from comove.llm.scratch import ScratchDirectory
from comove.runtime import ROW_OVERHEAD_BYTES, materialize

_INVERTED_LIST_KEYS = ["label", "dimensions", "list"]
_TILE_KEYS = [*_INVERTED_LIST_KEYS, "member_part", "query_part"]
# Member partitions are numbered upwards from 0, and visitor partitions downwards from this value.
_FIRST_QUERY_PART = -1
# Allows for rounding error in the index, which uses single precision.
_DISTANCE_TOLERANCE = 0.01


class IndexOptions(NamedTuple):
    """Options for building and searching the index.

    The quantiser is trained on at most ``sample_rows`` vectors, sampled by hash, and then encodes every vector.
    The index has about ``lists`` inverted lists, by default the square root of the vector count, even if that
    exceeds the sample size. A query probes the lists whose boundary is within ``probe_deviations`` standard
    deviations of a neighbour's offset in a random direction. Infinity probes every list that could contain
    a neighbour, which guarantees full recall. Each side of a tile holds about ``tile_rows`` vectors.
    """

    sample_rows: int = 32_768
    lists: int | None = None
    probe_deviations: float = 3.0
    tile_rows: int = 512


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, options: IndexOptions = IndexOptions()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows with ``vec_id``, ``embedding`` and ``label``.

    Two rows are linked if they have the same label and dimension, and the index finds that their cosine
    similarity in double precision is at least ``threshold``. ``n_links`` counts the other directly linked rows,
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if that is the row's id.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Duplicate rows are linked to each other. ``component_id`` is null only if every
    id in the component is null.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    configure_arrow_batch_size(vectors.sparkSession)
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    content_hash = array(
        *(xxhash64(lit(seed), "label", "embedding") for seed in range(2))
    )
    # Invalid rows never match. Key them by id so that they do not all shuffle to one task.
    digest = when(is_valid, content_hash).otherwise(array(id_to_rank("vec_id")))

    with ScratchDirectory(vectors.sparkSession, "embeddings") as scratch:
        distinct_vectors = scratch.table(
            vectors.filter(is_valid)
            .groupBy(digest.alias("digest"), "label", "embedding")
            .agg(
                F.min(id_to_rank("vec_id")).alias("rank"), F.count("*").alias("copies")
            )
            .withColumns(
                {"node": monotonically_increasing_id(), "dimensions": size("embedding")}
            )
        )
        edges = materialize(
            _search_neighbours(distinct_vectors, threshold, options, scratch)
        )
        clusters = label_connected_components(
            distinct_vectors.select("node", "digest", "rank", "copies"), edges
        )
        clusters = clusters.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        link_count = coalesce("links", lit(0)) + col("copies") - 1
        clusters = materialize(
            clusters.select(
                "digest", "copies", "component_id", link_count.alias("n_links")
            )
        )

    joined, cluster = lookup_join(
        vectors, clusters, SkewSpec("copies", "vec_id"), digest=digest
    )
    component_id = coalesce(cluster.component_id, col("vec_id").cast("long"))
    link_count = coalesce(cluster.n_links, lit(0))
    is_representative = component_id.eqNullSafe(col("vec_id"))
    return select_with_results(
        joined,
        vectors,
        n_links=link_count,
        component_id=component_id,
        kept=is_representative,
    )


def _search_neighbours(
    vectors: DataFrame,
    threshold: float,
    options: IndexOptions,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return each linked ``node`` per tile, with its spanning tree ``root`` and linked row count, ``links``."""
    quantiser = _fit_quantiser(vectors, options)
    radius = math.sqrt(2 - 2 * threshold)
    margin = radius * min(1.0, options.probe_deviations / math.sqrt(quantiser.width))

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_unit_vectors(batch["embedding"], quantiser.width)
            assigned_lists, codes, errors = quantiser.encode(points)
            rows, probed_lists = quantiser.probes(points, margin)
            probe_mask = probed_lists >= assigned_lists[rows]
            row_offsets = np.arange(len(points) + 1)
            index_columns = {
                "home": assigned_lists,
                "code": pack_binary(codes.ravel(), row_offsets * codes.shape[1]),
                "error": errors,
                "probes": lists(
                    probed_lists[probe_mask],
                    np.searchsorted(rows[probe_mask], row_offsets),
                ),
            }
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | index_columns
            )

    def process_tile(tile: pa.Table) -> pa.Table:
        return _cluster_tile(tile, quantiser, threshold, radius)

    vectors = vectors.drop("digest", "rank")
    schema = f"{vectors.schema.toDDL()}, home long, code binary, error float, probes array<long>"
    indexed = scratch.table(vectors.mapInArrow(index_batches, schema))
    return (
        _assign_tiles(indexed, options.tile_rows)
        .groupBy(_TILE_KEYS)
        .applyInArrow(process_tile, "node long, root long, links long")
    )


def _fit_quantiser(vectors: DataFrame, options: IndexOptions) -> Quantiser:
    count = vectors.count()
    sample_hash = col("digest")[0]
    oversampled = vectors.filter(
        pmod(sample_hash, lit(max(count, 1))) < 2 * options.sample_rows + 64
    )
    sample = (
        oversampled.orderBy(sample_hash)
        .limit(options.sample_rows)
        .select("embedding")
        .toArrow()["embedding"]
    )
    if not count:
        sample = pa.array([[1.0]])
    width = padded_width(int(np.median(pc.list_value_length(sample).to_numpy())))
    return Quantiser.fit(
        _to_unit_vectors(sample, width), max(options.lists or math.isqrt(count), 1)
    )


def _assign_tiles(indexed: DataFrame, tile_rows: int) -> DataFrame:
    """Partition each list's members and visitors, and pair each member partition with every partition once.

    The first visitor partition shares each member partition's self-join tile, so a short list needs only one tile.
    """
    entries = indexed.withColumn("list", explode("probes"))
    is_member = col("list") == col("home")
    node_hash = xxhash64("node")
    list_sizes = entries.groupBy(_INVERTED_LIST_KEYS).agg(
        F.count("*").alias("entries"),
        ceil(count_if(is_member) / tile_rows).alias("member_parts"),
        ceil(count_if(~is_member) / tile_rows).alias("visitor_parts"),
    )
    list_sizes = materialize(list_sizes.filter("member_parts > 0"))
    table_bytes = list_sizes.agg(
        F.sum(octet_length(col("label").cast("string")) + ROW_OVERHEAD_BYTES)
    ).first()[0]
    part = when(is_member, pmod(node_hash, "member_parts")).otherwise(
        _FIRST_QUERY_PART - pmod(node_hash, "visitor_parts")
    )
    paired_parts = sequence(
        when(is_member, -col("visitor_parts")).otherwise(0), col("member_parts") - 1
    )
    low = least("part", "other")
    high = greatest("part", "other")
    return (
        salted_join(
            entries,
            list_sizes,
            _INVERTED_LIST_KEYS,
            SkewSpec("entries", "node", table_bytes),
        )
        .withColumn("part", part)
        .withColumn("other", explode(array_remove(paired_parts, _FIRST_QUERY_PART)))
        .withColumns(
            {
                "member_part": high,
                "query_part": when(low == _FIRST_QUERY_PART, high).otherwise(low),
            }
        )
        .drop("home", "probes", "entries", "member_parts", "visitor_parts", "other")
    )


def _cluster_tile(
    tile: pa.Table, quantiser: Quantiser, threshold: float, radius: float
) -> pa.Table:
    node, copies, error, part = to_numpy_columns(
        tile, "node", "copies", "error", "part"
    )
    member_part, query_part = (
        tile[side][0].as_py() for side in ("member_part", "query_part")
    )
    is_member = part == member_part
    queries = np.flatnonzero(~is_member | (query_part == member_part))
    members = np.flatnonzero(is_member)
    codes = unpack_binary(tile["code"], "u1")[0].reshape(len(node), -1)[members]
    points = _to_unit_vectors(tile["embedding"], quantiser.width)[queries]
    distances = quantiser.table_distances(points, tile["list"][0].as_py(), codes)

    is_candidate = distances <= radius + error[members] + _DISTANCE_TOLERANCE
    is_candidate &= ~is_member[queries, None] | (queries[:, None] < members)
    query_mask = is_candidate.any(axis=1)
    member_mask = is_candidate.any(axis=0)
    queries = queries[query_mask]
    members = members[member_mask]

    vectors = _scale_embeddings(tile["embedding"])[0].reshape(len(node), -1)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    cosines = (
        vectors[queries]
        @ vectors[members].T
        / np.sqrt(squared_norms[queries, None] * squared_norms[members])
    )
    is_linked = is_candidate[np.ix_(query_mask, member_mask)] & (cosines >= threshold)

    link_counts = np.zeros(len(node), np.int64)
    link_counts[queries] += is_linked @ copies[members]
    link_counts[members] += copies[queries] @ is_linked
    rows, columns = np.nonzero(is_linked)
    roots = find_component_roots(len(node), queries[rows], members[columns])
    return pa.table({"node": node, "root": node[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _scale_embeddings(
    embeddings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened, rescaled values and the vector lengths.

    Scaling each vector by a power of two is exact and keeps its squared norm from overflowing or underflowing.
    """
    lengths = pc.list_value_length(embeddings).to_numpy()
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    _, exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), lengths_to_offsets(lengths)[:-1])
    )
    return np.ldexp(values, np.repeat(-exponents, lengths)), lengths


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalise the vectors, then zero-pad or truncate them to ``width``. Truncation never increases distances."""
    values, lengths = _scale_embeddings(embeddings)
    values /= np.repeat(
        np.sqrt(np.add.reduceat(values**2, lengths_to_offsets(lengths)[:-1])), lengths
    )
    if (lengths == width).all():
        return values.astype(np.float32).reshape(-1, width)
    points = np.zeros((len(lengths), width), np.float32)
    columns = concat_ranges(0, lengths)
    in_bounds = columns < width
    points[segment_ids(lengths)[in_bounds], columns[in_bounds]] = values[in_bounds]
    return points
