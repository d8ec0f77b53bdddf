"""Test the queries and the pipeline against brute-force implementations on the sample corpus."""

import hashlib
import struct

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from blotter import plain_sql
from blotter.llm import bpe, queries
from tests.llm import brute_force
from tests.llm.corpora import collect_sorted_by_id, words_of
from tests.llm.test_bpe import make_reference_encoder


@pytest.fixture(scope="module")
def texts(sample):
    docs = pq.read_table(sample / "documents.parquet").sort_by("doc_id")
    assert docs["doc_id"].to_pylist() == list(range(len(docs)))
    return docs["text"].to_pylist()


@pytest.fixture(scope="module")
def items(sample):
    return [
        tuple(row.values())
        for row in pq.read_table(sample / "benchmark.parquet").to_pylist()
    ]


def sha256_hex(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def assert_rows(result_df, columns: str, expected) -> None:
    """Assert that the schema starts with `doc_id` and `columns`, and that `columns` hold the expected values."""
    dtypes = [tuple(column.split()) for column in columns.split(",")]
    assert result_df.dtypes[: len(dtypes) + 1] == [("doc_id", "bigint"), *dtypes]
    assert [
        row[1 : len(dtypes) + 1] for row in collect_sorted_by_id(result_df)
    ] == list(expected)


def run_and_verify_query(spark, sample, query):
    """Run a query, assert that it matches its plain SQL equivalent in DuckDB, and return the result."""
    result_df = query(spark, sample)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'"
            )
        expected = connection.sql(plain_sql.read_statement(query.__name__))
        assert (result_df.columns, collect_sorted_by_id(result_df)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )
    return result_df


def test_passage_removals(spark, sample, texts):
    word_counts = [len(words_of(text)) for text in texts]
    assert_rows(
        run_and_verify_query(spark, sample, queries.passage_removals),
        "n_words bigint, n_removed bigint, kept_sha256 string",
        (
            (n_words, n_words - len(kept_words), sha256_hex(" ".join(kept_words)))
            for n_words, kept_words in zip(
                word_counts, brute_force.deduplicate_word_windows(texts)
            )
        ),
    )


def test_quality_verdicts(spark, sample, texts):
    verdicts_df = queries.quality_verdicts(spark, sample)
    assert_rows(
        verdicts_df,
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean",
        (
            (
                *counts.values(),
                counts["n_words"] < 50
                or 2 * counts["n_repeat_words"] > counts["n_words"],
            )
            for counts in map(brute_force.quality_counts, texts)
        ),
    )
    rows = verdicts_df.join(
        queries.read_table(spark, sample, "labels"), "doc_id"
    ).collect()
    assert not any(row.kept for row in rows if row.base_failed)
    positives_kept = [
        row.kept for row in rows if row.quality == 1 and not row.base_failed
    ]
    negatives_kept = [row.kept for row in rows if row.quality == 0]
    assert sum(positives_kept) > 0.98 * len(positives_kept) and sum(
        negatives_kept
    ) < 0.05 * len(negatives_kept)


def test_url_verdicts(spark, sample):
    rows = queries.url_verdicts(spark, sample).collect()
    assert (
        len({row.page_id for row in rows})
        == pq.read_metadata(sample / "pages.parquet").num_rows
    )
    assert {row.rule for row in rows} == {None, *queries.URL_RULES}
    assert all(row.verdict == queries.URL_RULES[row.rule] for row in rows if row.rule)
    assert {row.verdict for row in rows if not row.rule} == {"allow", "block"}


def test_near_duplicate_groups(spark, sample, texts):
    shingle_counts = [len(brute_force.shingles(text)) for text in texts]
    assert_rows(
        run_and_verify_query(spark, sample, queries.near_duplicate_groups),
        "n_shingles bigint, component_id bigint",
        zip(
            shingle_counts,
            brute_force.connected_components(
                len(texts), brute_force.jaccard_pairs(texts)
            ),
        ),
    )


def test_byte_removals(spark, sample, texts):
    byte_counts = [len(text.encode()) for text in texts]
    assert_rows(
        queries.byte_removals(spark, sample),
        "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
        (
            (n_bytes, n_bytes - len(kept_bytes), len(spans), sha256_hex(kept_bytes))
            for n_bytes, (kept_bytes, spans) in zip(
                byte_counts, brute_force.remove_duplicate_substrings(texts)
            )
        ),
    )


def test_line_removals(spark, sample, texts):
    rows = collect_sorted_by_id(queries.line_removals(spark, sample))
    assert [row.text for row in rows] == brute_force.deduplicate_lines(texts)


def test_token_round_trip(spark, sample, texts):
    encoded = map(make_reference_encoder(bpe.read_ranks()), texts)
    assert_rows(
        queries.token_round_trip(spark, sample),
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        (
            (len(ids), sha256_hex(struct.pack(f"<{len(ids)}I", *ids)), sha256_hex(text))
            for ids, text in zip(encoded, texts)
        ),
    )


def test_benchmark_overlap(spark, sample, texts, items):
    assert_rows(
        run_and_verify_query(spark, sample, queries.benchmark_overlap),
        "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
        (
            (
                n_words,
                n_hit,
                len(item_ids),
                sha256_hex(",".join(item_ids)),
                0 < n_words <= 20 * n_hit,
            )
            for n_words, n_hit, item_ids in brute_force.contamination(texts, items)
        ),
    )


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, sample, texts, items
):
    quality_ids = [
        row.doc_id
        for row in collect_sorted_by_id(queries.quality_scores(spark, sample))
        if row.predicted
    ]
    deduped_docs = zip(
        quality_ids,
        brute_force.deduplicate_lines([texts[doc_id] for doc_id in quality_ids]),
    )
    ids, deduped_texts = zip(
        *((i, text) for i, text in deduped_docs if words_of(text) or text == texts[i])
    )
    component_ids = brute_force.connected_components(
        len(deduped_texts), brute_force.jaccard_pairs(deduped_texts)
    )
    is_clean = [
        not 0 < n_words <= 20 * n_hit
        for n_words, n_hit, _ in brute_force.contamination(deduped_texts, items)
    ]
    kept_indexes = [
        i
        for i, component_id in enumerate(component_ids)
        if component_id == i and is_clean[i]
    ]
    assert (
        len(texts)
        > len(quality_ids)
        > len(deduped_texts)
        > len(kept_indexes)
        > len(texts) / 2
    )

    encode = make_reference_encoder(bpe.read_ranks())
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, str(sample)))
    assert [row.doc_id for row in rows] == [ids[i] for i in kept_indexes]
    assert [row.token_ids for row in rows] == [
        encode(deduped_texts[i]) for i in kept_indexes
    ]
