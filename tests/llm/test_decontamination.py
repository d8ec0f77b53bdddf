"""Test automaton-based contamination detection against a brute-force n-gram lookup."""

import random

import pytest

from blotter.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    make_overlapping_texts,
    random_words,
    words_of,
)


@pytest.mark.parametrize("max_automaton_bytes", [3_000_000, 8_000])
def test_matches_brute_force_with_single_or_multiple_automata(
    spark, max_automaton_bytes
):
    texts = make_overlapping_texts(seed=3) + [
        "ends with half",
        "an item",
        "HALF_an... item!",
        "ÜNÏ",
    ]
    excerpts = [
        ", ".join(words_of(text)[3:30]).replace("w", "W") for text in texts[:20]
    ]
    items = [
        *enumerate(excerpts),
        (3, excerpts[4]),
        (3, excerpts[4]),
        (20, "half an item"),
    ]
    items += [(None, "one"), (21, None), (22, "?!"), (23, "Ünï")]
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    docs_df = documents(spark, texts).sortWithinPartitions("doc_id")
    rows = collect_sorted_by_id(
        find_contamination(
            docs_df, benchmark_df, max_automaton_bytes=max_automaton_bytes
        )
    )
    expected = brute_force.contamination(texts, items)
    assert [(row.n_words, row.n_hit, row["items"]) for row in rows] == expected
    assert [row.contaminated for row in rows] == [
        0 < n_words <= 20 * n_hit for n_words, n_hit, _ in expected
    ]


def test_hit_offsets_refer_to_original_text(spark):
    filler = " ".join(random_words(random.Random(1), 95))
    at_threshold = f"who wrote it {filler} Émile Zola"
    texts = [
        "😀 é — WHO   wrote, it? ü; Émile Zola.",
        at_threshold,
        f"{at_threshold} x",
    ]
    benchmark_df = spark.createDataFrame(
        [("q1", "Who wrote it", "Émile zola")], ["id", "q", "a"]
    )
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, item_col="id", item_text_cols=("q", "a")
    )
    rows = collect_sorted_by_id(result_df)
    passages = [texts[0][hit.start : hit.end] for hit in rows[0].hits]
    assert passages == ["WHO   wrote, it", "Émile Zola"]
    assert [(row.n_words, row.n_hit, row.contaminated) for row in rows[1:]] == [
        (100, 5, True),
        (101, 5, False),
    ]


def test_empty_benchmark_produces_no_hits(spark):
    benchmark_df = spark.createDataFrame([], "item_id bigint, text string")
    (row,) = find_contamination(documents(spark, ["two words"]), benchmark_df).collect()
    assert row[2:] == (2, 0, [], [], False)
