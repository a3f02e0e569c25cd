"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only DataFrame functions.

A source upsampled to 1.4 times its word count contributes one guaranteed copy of every document. The remaining
0.4 is a sample with a fixed word budget: documents are ranked by the odds of a uniform draw divided by the
odds of their inclusion probability, and selected in ascending rank order until the budget is reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from comove.llm.columns import unused_column_prefix, select_with_results, word_count
from comove.llm.joins import SkewSpec, lookup_join
from comove.llm.scratch import ScratchDirectory
from comove.runtime import materialize

type Weights = Mapping[str | None, float] | Sequence[float]

# Estimated size of a row in the sources table, excluding the source name.
_SOURCE_ROW_BYTES = 192


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words in the text."""
    return docs.withColumn("size", word_count())


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total: float = 1.0,
    max_copies: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated as many times as ``allocate_copies`` specifies."""
    row_col = unused_column_prefix(docs)
    sized_docs = docs.select(
        "doc_id", "source", word_count().alias("size"), struct("*").alias(row_col)
    )
    allocated = allocate_copies(sized_docs, weights, total, max_copies, seed)
    return allocated.select(
        row_col, explode(array_repeat(lit(True), col("copies")))
    ).select(f"{row_col}.*")


def allocate_copies(
    docs: DataFrame,
    weights: Weights,
    total: float = 1.0,
    max_copies: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` and ``copies`` to rows with ``doc_id``, ``source`` and ``size``.

    A budget of ``total`` times the sum of all sizes is split across sources by weight. ``weights`` is either a
    mapping from source to weight, with 0 for unlisted sources, or a sequence assigned round-robin to the sources
    in code point order. Targets are capped at ``max_copies`` times the source size, and the excess is
    redistributed by weight. A source's total ``taken`` is within half a document of its target. Longer documents
    are somewhat more likely to be sampled. Draws depend only on ``seed``, id and size, so reruns are deterministic.

    A null source is treated as its own source and sorts last. A null size counts as 0, and a source of size 0
    has target 0. Rows with the same source, id (including null) and size tie, and are sampled as one document.
    """
    if total < 0 or max_copies < 1:
        raise ValueError(
            "total must not be negative, and max_copies must be at least 1"
        )
    size = coalesce(col("size").cast("long"), lit(0))
    # Wrap the source in a struct to make the join key null-safe.
    source = struct(col("source").cast("string").alias("name"))
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), col("doc_id").cast("long"), size), 12)
        + 0.5
    ) / 2**52

    with ScratchDirectory(docs.sparkSession, "mixing") as scratch:
        draws = scratch.table(
            docs.select(
                source.alias("source"), size.alias("size"), uniform.alias("uniform")
            )
        )
        sources = draws.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
        sources = scratch.table(_with_weights(sources, weights, scratch))
        name_bytes = coalesce(octet_length("source.name"), lit(0))
        corpus_size, table_bytes = sources.agg(
            F.sum("source_size"), F.sum(name_bytes + _SOURCE_ROW_BYTES)
        ).first()
        targets = _with_target_sizes(sources, total * (corpus_size or 0), max_copies)
        plan = materialize(_with_cutoffs(targets, draws, table_bytes or 0, scratch))

    joined, source_plan = lookup_join(
        docs, plan, SkewSpec("documents", "doc_id", table_bytes or 0), source=source
    )
    rank = _pareto_rank(uniform, size, source_plan)
    is_sampled = (rank < source_plan.cutoff) | (
        (rank == source_plan.cutoff) & source_plan.takes_cutoff
    )
    copies = (source_plan.certain + when(is_sampled, 1).otherwise(0)).cast("int")
    return select_with_results(
        joined,
        docs,
        source_size=source_plan.source_size,
        target=source_plan.target,
        taken=copies * size,
        copies=copies,
    )


def _with_weights(
    sources: DataFrame, weights: Weights, scratch: ScratchDirectory
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        names = array(
            *(struct(lit(name).cast("string").alias("name")) for name in weights)
        )
        return sources.withColumn(
            "weight", lit([0.0, *values])[array_position(names, col("source"))]
        )

    # Sources can be high-cardinality (e.g. one per website), so number them per range partition.
    by_name = col("source.name").asc_nulls_last()
    partitioned = scratch.table(
        sources.repartitionByRange(by_name).withColumn("part", spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    partition_offsets = (
        partitioned.groupBy("part").count().select("part", offset.alias("earlier"))
    )
    source_index = (
        col("earlier")
        + row_number().over(Window.partitionBy("part").orderBy(by_name))
        - 1
    )
    return partitioned.join(partition_offsets, "part").select(
        *sources.columns, lit(values)[source_index % len(values)].alias("weight")
    )


def _with_target_sizes(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the word budget across sources by water-filling.

    The words per unit of weight are increased until the uncapped sources use up the remaining budget.
    """
    capacity = (col("source_size") * max_copies).cast("double")
    level = 0.0
    while True:
        is_capped = capacity <= level * col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_level = (
            (budget - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    target = least(capacity, level * col("weight"))
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.withColumns(
        {"target": target, "certain": floor(rate), "fraction": rate - floor(rate)}
    )


def _length_score(size: Column, source: Column) -> Column:
    """Score a document's length between 0 and 1, with 0.5 at the mean size for its source."""
    return try_divide(size, size + source.source_size / source.documents)


def _pareto_rank(uniform: Column, size: Column, source: Column) -> Column:
    """Return the Pareto sampling rank, or null if the source needs no sampling.

    Inclusion probabilities lie strictly between 0 and 1, and their size-weighted mean is the source's
    sampling fraction.
    """
    centred_score = _length_score(size, source) - source.mean_score
    inclusion_probability = source.fraction * (
        1 + (1 - source.fraction) * centred_score
    )
    return try_divide(_odds(uniform), _odds(inclusion_probability))


def _odds(probability: Column) -> Column:
    return try_divide(probability, 1 - probability)


def _with_cutoffs(
    sources: DataFrame, draws: DataFrame, table_bytes: int, scratch: ScratchDirectory
) -> DataFrame:
    """Add the cutoff rank at which each source's sample reaches its budget, and whether the cutoff is inclusive.

    To avoid sorting a whole source, its n ranks are grouped into about sqrt(n) buckets. Per-bucket totals locate
    the bucket containing the cutoff, and only that bucket's documents are sorted.
    """
    size = col("size")

    def join_draws(lookup: DataFrame) -> tuple[DataFrame, Column]:
        return lookup_join(
            draws,
            lookup,
            SkewSpec("documents", "uniform", table_bytes),
            source=col("source"),
        )

    # Sum as decimal so that the result is order-independent and reruns produce identical ranks.
    joined, source_stats = join_draws(sources)
    score_sum = F.sum(
        (size * _length_score(size, source_stats)).cast("decimal(28,6)")
    ).cast("double")
    scores = joined.groupBy("source").agg(
        try_divide(score_sum, F.sum(size)).alias("mean_score")
    )
    sources = scratch.table(sources.join(scores, "source"))

    def rank_documents(lookup: DataFrame) -> DataFrame:
        joined, source_stats = join_draws(lookup)
        rank = _pareto_rank(col("uniform"), size, source_stats)
        approx_quantile = 1 - 1 / (1 + rank * _odds(source_stats.fraction))
        bucket = floor(approx_quantile * sqrt(source_stats.documents))
        return joined.filter(source_stats.fraction > 0).select(
            "source",
            size,
            rank.alias("cutoff"),
            bucket.alias("cell"),
            source_stats.alias("own"),
        )

    sample_budget = col("target") - col("certain") * col("source_size")
    cutoff_buckets = _find_cutoff_step(
        rank_documents(sources.withColumn("wanted", sample_budget)), "cell"
    ).drop("words")
    bucket_docs = rank_documents(
        scratch.table(sources.join(cutoff_buckets, "source"))
    ).filter("cell = own.cell")
    include_cutoff = (2 * col("wanted") >= col("words")).alias("takes_cutoff")
    return sources.join(
        _find_cutoff_step(bucket_docs, "cutoff").select(
            "source", "cutoff", include_cutoff
        ),
        "source",
        "left",
    )


def _find_cutoff_step(ranked_docs: DataFrame, step_col: str) -> DataFrame:
    """For each source, find the ``step_col`` value at which the cumulative word count first exceeds the budget.

    The result includes that step's word count (``words``) and the budget remaining before it (``wanted``).
    """
    step_totals = ranked_docs.groupBy("source", step_col).agg(
        F.sum("size").alias("words"), F.max("own.wanted").alias("wanted")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy(step_col)
    ) - col("words")
    return step_totals.withColumn("wanted", col("wanted") - preceding_words).filter(
        "0 <= wanted AND wanted < words"
    )
