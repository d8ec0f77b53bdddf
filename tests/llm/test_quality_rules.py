"""Test the quality metrics against a pure Python reference, and the threshold rules that use them."""

import random

import pytest

from blotter.llm.quality_rules import Threshold, apply_quality_rules
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    make_overlapping_texts,
    random_words,
)


def test_counts_match_brute_force(spark):
    texts = make_overlapping_texts(seed=2) + [
        "a b",
        "a a a a",
        "a\n a\na\n \n \na\r",
        "<#> 5% & $|*",
    ]
    for row, text in zip(
        collect_sorted_by_id(apply_quality_rules(documents(spark, texts))),
        texts,
        strict=True,
    ):
        assert brute_force.quality_counts(text).items() <= row.asDict().items()


def test_low_quality_texts_fail_only_the_expected_rule(spark):
    words = random_words(random.Random(1), 60)
    phrases = [f"The {word}" for word in words]
    cases = [
        ([], " ".join(phrases[:25])),
        (["n_words"], " ".join(phrases[:24]) + " word"),
        (["mean_word_length"], " ".join(phrase + "x" * 30 for phrase in phrases)),
        (["symbol_ratio"], "# ".join(phrases)),
        (["stop_word_ratio"], " ".join(words)),
        (["repeat_word_ratio"], " ".join(phrases * 2)),
        (["dup_line_ratio"], "Menu\n" + " ".join(phrases) + "\nMenu"),
        (["bullet_line_ratio"], "\n".join(f" •{word} the" for word in words)),
        (["ellipsis_line_ratio"], "… \r\n".join(phrases)),
    ]
    rows = collect_sorted_by_id(
        apply_quality_rules(documents(spark, [text for _, text in cases]))
    )
    assert [(row.failed_rules, row.kept) for row in rows] == [
        (failures, not failures) for failures, _ in cases
    ]


def test_supports_custom_thresholds(spark):
    docs_df = documents(spark, [None, "a", "a\nb", "a\nb\nc"])
    result_df = apply_quality_rules(
        docs_df, thresholds=[Threshold("n_lines", 1, 2)], stop_words=()
    )
    assert [row.kept for row in collect_sorted_by_id(result_df)] == [
        False,
        True,
        True,
        False,
    ]
    assert all(
        row.kept for row in apply_quality_rules(docs_df, thresholds=[]).collect()
    )
    with pytest.raises(ValueError, match="n_pages"):
        apply_quality_rules(docs_df, thresholds=[Threshold("n_pages", 1)])
