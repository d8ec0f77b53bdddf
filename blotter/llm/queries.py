"""Queries that run each operator on a full corpus table, replacing long values with digests.

The corpus directory contains `documents`, `labels`, `benchmark` and `pages` as `NAME.parquet`.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    arrow_udf,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from blotter.llm import bpe, url_filter
from blotter.llm.columns import null_to_empty
from blotter.llm.decontamination import find_contamination
from blotter.llm.jaccard_join import group_near_duplicates
from blotter.llm.line_dedup import remove_repeated_lines
from blotter.llm.quality_classifier import fit_quality_model, score_quality
from blotter.llm.quality_rules import apply_quality_rules
from blotter.llm.substring_dedup import remove_repeated_passages
from blotter.llm.suffix_dedup import remove_repeated_bytes
from blotter.llm.texts import limit_arrow_batch_size

MIN_QUALITY_SCORE = 0.3
URL_RULES = {
    "net/": url_filter.BLOCK,
    "example.net/en/": url_filter.ALLOW,
    "example.com/de/": url_filter.BLOCK,
    "org/fr/": url_filter.ALLOW,
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the `documents` table and limit the session's Arrow batch size."""
    limit_arrow_batch_size(spark)
    return read_table(spark, source, "documents")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def with_quality_score(docs: DataFrame, source: str) -> DataFrame:
    """Add `score` using a classifier fitted on the corpus labels, excluding the holdout set."""
    train_labels = read_table(docs.sparkSession, source, "labels").filter(
        ~is_held_out()
    )
    return score_quality(docs, fit_quality_model(docs, train_labels))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with the k-NN quality classifier."""
    return with_quality_score(read_documents(spark, source), source).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def passage_removals(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages of 13+ words found in an earlier document, and hash the remaining words."""
    single_spaced = regexp_replace(
        null_to_empty("text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return remove_repeated_passages(read_documents(spark, source)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(single_spaced), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Apply the quality rules to each document; `base_failed` flags short or repetitive ones."""
    base_rules = lit(["n_words", "repeat_word_ratio"])
    return apply_quality_rules(read_documents(spark, source)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page's URL by rule, or with a tree model trained on the crawl's spam hosts."""
    pages = read_table(spark, source, "pages")
    model = url_filter.fit_url_model(url_filter.label_by_host_words(pages))
    classified = url_filter.filter_urls(pages, model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    grouped = group_near_duplicates(read_documents(spark, source))
    return grouped.select("doc_id", "n_shingles", "component_id")


def byte_removals(spark: SparkSession, source: str) -> DataFrame:
    """Remove 100-byte substrings that have an earlier occurrence, and hash the remaining bytes."""
    return remove_repeated_bytes(read_documents(spark, source)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def line_removals(spark: SparkSession, source: str) -> DataFrame:
    """Remove runs of lines that have an earlier occurrence, and return the remaining text."""
    return remove_repeated_lines(read_documents(spark, source)).select(
        "doc_id",
        "n_lines",
        "n_removed",
        size("repeats").cast("bigint").alias("n_runs"),
        "text",
    )


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""

    @arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        packed = (row.values.to_numpy().astype("<u4") for row in token_ids)
        return pa.array(
            [hashlib.sha256(row).hexdigest() for row in packed], pa.string()
        )

    ranks = bpe.read_ranks()
    return bpe.decode(bpe.encode(read_documents(spark, source), ranks), ranks).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document that are covered by a passage from the benchmark."""
    docs = read_documents(spark, source)
    benchmark = read_table(spark, source, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
