"""Predefined queries that run the corpus operators on full tables. Each takes a SparkSession and a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, lit, sha2

from comove.llm import (
    bpe,
    embeddings,
    jaccard,
    mixing,
    packing,
    quality,
    sharding,
    substrings,
    urls,
    wordpiece,
)
from comove.llm.columns import normalize_whitespace, text_or_empty
from comove.llm.merges import MergeTable
from comove.runtime import materialize, new_run_folder

BPE_FILE = "byte_bpe_50k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"
END_OF_TEXT = b"<|endoftext|>"
SEQUENCE_LENGTH = 2048
NUM_SHARDS = 40
MIX_OPTIONS = {"weights": (3, 1, 2), "total": 1.5, "max_copies": 2}
URL_RULES = (
    urls.UrlRule("allow", "com", "/"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to ``filename`` in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mixture 1.5 times the size of the corpus."""
    sizes_df = mixing.with_word_counts(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "size"
    )
    allocated_df = mixing.allocate_copies(materialize(sizes_df), **MIX_OPTIONS)
    return allocated_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document. Return word counts and a digest of the remaining text."""
    deduplicated_df = substrings.remove_repeated_passages(
        _read_texts(spark, data_dir), window=50
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace(), 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes."""
    docs = _read_texts(spark, data_dir).withColumn("text_crc32", crc32(text_or_empty()))
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharding.assign_shards(docs, NUM_SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    automaton = wordpiece.WordPieceAutomaton.from_file(
        get_tokenizer_path(WORD_PIECE_FILE, tokenizer_dir)
    )
    return wordpiece.count_tokens(_read_texts(spark, data_dir), automaton).drop("text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    return encode_with_digests(_read_texts(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's token ids, with SHA-256 digests of the ids and the decoded text."""
    merge_table = MergeTable.from_file(get_tokenizer_path(BPE_FILE, tokenizer_dir))
    return bpe.round_trip(docs, merge_table).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    options = jaccard.SimilarityOptions(width=4, threshold=0.85)
    return jaccard.cluster_near_duplicates(_read_texts(spark, data_dir), options).drop(
        "text"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label, using a cosine similarity threshold of 0.98."""
    clustered_df = embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )
    return clustered_df.select("vec_id", "n_links", "component_id", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked, with the matching rule or terms."""
    return urls.classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, write them to shared storage and read them back."""
    merge_table = MergeTable.from_file(get_tokenizer_path(BPE_FILE, tokenizer_dir))
    layout = packing.SequenceLayout(
        SEQUENCE_LENGTH, len(merge_table.tokens), merge_table.specials[END_OF_TEXT]
    )
    return packing.write_sequences(
        _read_texts(spark, data_dir),
        layout,
        new_run_folder(spark, "sequences"),
        merge_table,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, filter decision and quality score."""
    scored_df = quality.score_quality(
        materialize(quality.measure(_read_texts(spark, data_dir)).drop("text"))
    )
    base_metrics = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select("doc_id", *base_metrics, "base_failed", "kept", "quality")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
