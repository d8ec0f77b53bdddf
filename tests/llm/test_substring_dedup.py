"""Test seed-and-extend passage deduplication against a brute-force set of all word windows."""

import random

import pytest

from blotter.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    make_overlapping_texts,
    random_words,
    words_of,
)


@pytest.mark.parametrize(("min_words", "anchor_words"), [(13, 5), (6, 1)])
@pytest.mark.usefixtures("small_parts")
def test_removes_windows_seen_in_earlier_documents(spark, min_words, anchor_words):
    texts = make_overlapping_texts(seed=min_words)
    docs_df = documents(spark, texts)
    rows = collect_sorted_by_id(
        remove_repeated_passages(
            docs_df, min_words=min_words, anchor_words=anchor_words
        )
    )
    assert [words_of(row.text) for row in rows] == brute_force.deduplicate_word_windows(
        texts, min_words
    )
    for row, text in zip(rows, texts):
        assert (row.n_words, row.n_words - row.n_removed) == (
            len(words_of(text)),
            len(words_of(row.text)),
        )
        assert row.n_removed or row.text == text
        for start, end, source_id, source_start in row.repeats:
            assert source_id < row.doc_id and end - start >= min_words
            passage = words_of(text)[start:end]
            assert words_of(texts[source_id])[source_start:][: len(passage)] == passage


def test_reports_full_duplicate_span_and_preserves_remaining_whitespace(spark):
    passage = " ".join(random_words(random.Random(1), 60))
    texts = [f"a b c {passage} d", f"x\ty\n{passage} z\n\nend"]
    first, second = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts))
    )
    assert (first.text, first.repeats) == (texts[0], [])
    assert (second.text, second.repeats) == ("x\ty\nz\n\nend", [(2, 62, 0, 3)])
