"""Convert raw documents to token IDs: filter, deduplicate, decontaminate and tokenize.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, which also holds
the labels and the benchmark. All stages except the last preserve their input columns.

    spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from blotter.llm import bpe
from blotter.llm.columns import WORD_PATTERN, pack_rows, unpack_rows
from blotter.llm.decontamination import find_contamination
from blotter.llm.jaccard_join import group_near_duplicates
from blotter.llm.line_dedup import remove_repeated_lines
from blotter.llm.queries import MIN_QUALITY_SCORE, read_table, with_quality_score
from blotter.llm.texts import limit_arrow_batch_size
from blotter.session import build_session
from blotter.workspace import materialize, release, scratch_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null text is scored as empty text. If there are no labels, all documents are kept.
    """
    scored = with_quality_score(_prepare_operator_input(docs), sf_dir)
    return _filter_original_rows(scored, col("score") >= MIN_QUALITY_SCORE)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated line sequences, and drop documents this leaves wordless.

    `n_chars` is recomputed when the text changes. Null and empty texts are kept, and a duplicate
    row counts as a later occurrence.
    """
    cleaned = remove_repeated_lines(_prepare_operator_input(docs))
    is_changed = col("n_removed") > 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_changed, length("text")).otherwise(
            col("row.n_chars")
        )
    return unpack_rows(
        cleaned.filter(~is_changed | col("text").rlike(WORD_PATTERN)), updates
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each exact or near-duplicate group, and all texts without words."""
    return _filter_original_rows(
        group_near_duplicates(_prepare_operator_input(docs)), col("is_first")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages. Null texts are kept."""
    flagged = find_contamination(
        _prepare_operator_input(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _filter_original_rows(flagged, ~col("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id, n_tokens, token_ids` for every row. Null or empty text yields no tokens."""
    encoded = bpe.encode(_prepare_operator_input(docs), bpe.read_ranks())
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "token_ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_tables() as scratch:
            result = stage(spark, docs, sf_dir)
        docs, previous_docs = materialize(result), docs
        release(previous_docs, *scratch)
    return docs


def _prepare_operator_input(docs: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and preserve the original columns in a `row` struct."""
    limit_arrow_batch_size(docs.sparkSession)
    return pack_rows(docs, doc_id=col("doc_id"), text=col("text"))


def _filter_original_rows(df: DataFrame, condition: Column) -> DataFrame:
    return df.filter(condition).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into token ids.")
    parser.add_argument(
        "source", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("out", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.out)
