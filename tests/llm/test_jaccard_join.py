"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from blotter.llm import jaccard_join
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    edited,
    make_overlapping_texts,
    random_words,
)


def make_near_duplicate_texts() -> list[str]:
    """Generate a chain of texts similar only to their neighbours, plus a cluster of near-duplicates."""
    rng = random.Random(5)
    chain = [random_words(rng, 70)]
    base_words = random_words(rng, 90)
    for _ in range(30):
        chain.append(edited(rng, chain[-1], 1))
    return [
        " ".join(words)
        for words in chain + [edited(rng, base_words, n % 5) for n in range(80)]
    ]


@pytest.mark.parametrize(("n", "percent"), [(5, 75), (2, 50)])
@pytest.mark.usefixtures("small_parts")
def test_groups_match_brute_force_connected_components(spark, monkeypatch, n, percent):
    monkeypatch.setattr(jaccard_join, "BLOCK_SIZE", 8)
    texts = (
        make_overlapping_texts(seed=n)
        + make_near_duplicate_texts()
        + ["ONE", "one two", "One\ttwo"]
    )
    rows = collect_sorted_by_id(
        jaccard_join.group_near_duplicates(
            documents(spark, texts), n=n, percent=percent
        )
    )
    expected = brute_force.connected_components(
        len(texts), brute_force.jaccard_pairs(texts, n, percent)
    )
    assert [row.component_id for row in rows] == expected
    assert [row.is_first for row in rows] == [
        doc_id == component_id for doc_id, component_id in enumerate(expected)
    ]
    assert [row.n_shingles for row in rows] == [
        len(brute_force.shingles(text, n)) for text in texts
    ]


def test_finds_all_similar_pairs_between_representatives(spark):
    exactly_at_threshold = ["a b c d e f g", "a b c d e f g h"]
    texts = (
        exactly_at_threshold
        + make_overlapping_texts(seed=9)
        + make_near_duplicate_texts()
    )
    pairs_df, members_df = jaccard_join.find_similar_pairs(documents(spark, texts))
    shingle_sets = [brute_force.shingles(text) for text in texts]
    representatives = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    assert [
        row.representative for row in collect_sorted_by_id(members_df)
    ] == representatives
    expected = [
        pair
        for pair in brute_force.jaccard_pairs(texts)
        if {*pair[:2]} <= {*representatives}
    ]
    assert (0, 1, 3, 4) in expected
    assert sorted(pairs_df.collect()) == sorted(expected)


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    base_words = random_words(rng, 150)
    pair_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    docs_df = documents(
        spark, [" ".join(edited(rng, base_words, 1)) for _ in range(600)]
    )
    assert {
        row.component_id
        for row in jaccard_join.group_near_duplicates(docs_df).collect()
    } == {0}
    assert sum(pair_counts) < 20 * 600
