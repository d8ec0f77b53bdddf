"""Test deduplication by depth-limited radix sort against a brute-force set of all byte windows."""

import pytest

from blotter.llm import suffix_dedup
from tests.llm import brute_force
from tests.llm.corpora import collect_sorted_by_id, documents, make_overlapping_texts


@pytest.mark.parametrize(("min_bytes", "max_bucket"), [(100, 1024), (100, 7), (21, 30)])
@pytest.mark.usefixtures("small_parts")
def test_removes_previously_seen_substrings(spark, monkeypatch, min_bytes, max_bucket):
    monkeypatch.setattr(suffix_dedup, "MAX_BUCKET_SEGMENTS", max_bucket)
    texts = make_overlapping_texts(seed=max_bucket)
    # A match must not span document boundaries, even if the documents are adjacent in a task.
    texts += ["0123456789abcdefghij" * 5, "-" * (min_bytes - 1), "-" * (min_bytes - 1)]
    rows = collect_sorted_by_id(
        suffix_dedup.remove_repeated_bytes(documents(spark, texts), min_bytes=min_bytes)
    )
    assert [
        (row.kept_bytes, row.spans) for row in rows
    ] == brute_force.remove_duplicate_substrings(texts, min_bytes)
    for row, text in zip(rows, texts):
        assert (
            row.n_bytes
            == len((text or "").encode())
            == row.n_removed + len(row.kept_bytes)
        )
