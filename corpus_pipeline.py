"""Pipeline that turns raw documents into a tokenized training mix using the ``comove.llm`` operators.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the ``documents`` schema.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, length, lit, struct, when

from comove.llm import jaccard, mixing, quality, queries, substrings
from comove.llm.columns import unused_column_prefix
from comove.llm.stages import run_stages, read_stage_result
from comove.runtime import new_run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster and deduplicate repeated rows. Texts with no words are kept."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityOptions(width=5, threshold=0.8)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur under a smaller id, and recompute ``n_chars`` for modified texts.

    Documents with all their words removed are dropped. Null and empty texts pass through unchanged.
    """
    row_col = unused_column_prefix(docs)
    metadata = struct("*").withField("text", lit(""))
    cleaned_df = substrings.remove_repeated_passages(
        docs.select("doc_id", "text", metadata.alias(row_col)), window=50
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col(row_col).n_chars)
    updated_row = (
        col(row_col).withField("text", col("text")).withField("n_chars", n_chars)
    )
    should_keep = (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    # Use explode because a filter would be pushed below the projection, evaluating passage removal twice.
    return cleaned_df.select(
        explode(when(should_keep, array(updated_row))).alias(row_col)
    ).select(f"{row_col}.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, keep or duplicate each row so that every source, including null, reaches its target weight."""
    return mixing.mix_sources(docs, **queries.MIX_OPTIONS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests to verify the round trip. Null text is treated as empty."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's result is written under ``output`` and read back.

    Pass the ``output`` of an interrupted run to resume after its last completed stage. Defaults to a new
    run folder under the shared folder.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    return run_stages(docs, STAGES, sf_dir, output or new_run_folder(spark, "corpus"))


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "--tables", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="where stages store their results; name it again to resume",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    run(spark, args.tables, args.output)
    for name, _ in STAGES:
        print(f"{name}: {read_stage_result(spark, args.output, name).count()} rows")


if __name__ == "__main__":
    main()
