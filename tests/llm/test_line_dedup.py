"""Test the suffix array against sorted suffixes, and line deduplication against a suffix trie."""

import os
import random

import pytest

import corpus_pipeline
from blotter.llm import suffix_array
from blotter.llm.line_dedup import remove_repeated_lines
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, documents


def test_suffix_array_lcp_and_matches_are_correct_across_slices(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "SLICE_SIZE", 7)
    rng = random.Random(3)
    id_lists = [
        [rng.randrange(2) for _ in range(rng.randrange(1, 25))] for _ in range(12)
    ]
    id_lists += [[1] * 19, id_lists[0], id_lists[1][2:] + id_lists[2]]
    rows = [(doc_id, 0, ids) for doc_id, ids in enumerate(id_lists)]
    sequences_df = spark.createDataFrame(
        rows, "doc bigint, first int, ids array<bigint>"
    )

    lcp_df = suffix_array.build_lcp_array(
        suffix_array.build_suffix_array(sequences_df), sequences_df
    )
    suffixes = sorted(
        (ids[pos:], doc_id, pos) for doc_id, _, ids in rows for pos in range(len(ids))
    )
    assert sorted(lcp_df.collect()) == [
        (rank, doc_id, pos, len(os.path.commonprefix([previous[0], ids])))
        for rank, (previous, (ids, doc_id, pos)) in enumerate(
            zip([([],), *suffixes], suffixes), 1
        )
    ]
    matches = suffix_array.find_longest_earlier_matches(lcp_df).collect()
    assert sorted(match[:3] for match in matches) == [
        (doc_id, pos, length)
        for doc_id, lengths in enumerate(
            brute_force.longest_previous_match_lengths(id_lists)
        )
        for pos, length in enumerate(lengths)
        if length
    ]


@pytest.mark.parametrize(("min_lines", "min_bytes"), [(1, 50), (3, 0)])
def test_removes_previously_seen_line_sequences(spark, min_lines, min_bytes):
    rng = random.Random(min_lines)
    common_lines = [
        "",
        "}",
        "Home",
        "Über uns",
        "a line of middling length",
        "long " * 12,
    ]
    texts = [
        "\n".join(
            rng.choice([*common_lines, str(rng.random())])
            for _ in range(rng.randrange(14))
        )
        for _ in range(60)
    ]
    texts += texts[:5] + 2 * EDGE_CASE_TEXTS
    docs_df = documents(spark, texts)
    rows = collect_sorted_by_id(
        remove_repeated_lines(docs_df, min_lines=min_lines, min_bytes=min_bytes)
    )
    assert [row.text for row in rows] == brute_force.deduplicate_lines(
        texts, min_lines, min_bytes
    )

    lines = [(text or "").split("\n") for text in texts]
    for row in rows:
        assert row.n_lines == len(lines[row.doc_id])
        assert row.n_removed == len(
            {start + i for start, n, *_ in row.repeats for i in range(n)}
        )
        for start, length, source_id, source_start in row.repeats:
            assert (source_id, source_start) < (row.doc_id, start)
            assert (
                lines[source_id][source_start:][:length]
                == lines[row.doc_id][start:][:length]
            )


def test_removes_short_duplicate_lines_only_if_they_contain_alphanumerics(spark):
    alnum_lines = ["Home", "7", "é", "首页", "٣"]
    non_alnum_lines = ["", "}", " ", "* * *", "—", "😀"]
    lines = [*alnum_lines, "-" * 50, *non_alnum_lines]
    texts = [
        f"above {doc_id}\n{line}\nbelow {doc_id}"
        for doc_id, line in enumerate(2 * lines)
    ]
    rows = collect_sorted_by_id(remove_repeated_lines(documents(spark, texts)))
    assert [
        line for row in rows for line in row.text.split("\n")[1:-1]
    ] == lines + non_alnum_lines


def test_pipeline_deduplicates_short_header_and_footer(spark):
    # The pages and their licence line are synthetic test data.
    bodies = [f"Page {doc_id}" for doc_id in range(30)]
    texts = [f"Home\n{body}\nAll rights reserved." for body in bodies]
    rows = collect_sorted_by_id(
        corpus_pipeline.delete_repeated_lines(spark, documents(spark, texts), "")
    )
    assert [row.text for row in rows] == [texts[0], *bodies[1:]]
