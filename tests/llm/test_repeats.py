"""Test duplicate key detection with varying packet sizes and a hot key."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import repeats
from blotter.llm.texts import mix64


def anchors(keys) -> np.ndarray:
    records = np.zeros(len(keys), repeats.ANCHOR_DTYPE)
    records["key"] = mix64(np.array(keys, np.uint64)).view(np.int64)
    records["doc"] = records["start"] = np.arange(len(keys))
    return records


@pytest.mark.parametrize("n_fragments", [1, 7, 300, 30_000_000])
def test_returns_exactly_the_records_with_duplicate_keys(monkeypatch, n_fragments):
    monkeypatch.setattr(repeats, "FRAGMENT_RECORDS", 50)
    rng = np.random.default_rng(n_fragments)
    records = anchors(
        np.where(rng.random(3000) < 1 / 3, 0, rng.integers(2500, size=3000))
    )
    packets = pa.concat_batches(
        repeats._build_packets(chunk, repeats._assign_fragments(chunk, n_fragments))
        for chunk in np.array_split(records, 9)
    )
    batches = pa.table(packets).sort_by("fragment").to_batches(max_chunksize=4)
    duplicates = pa.Table.from_batches(
        repeats._filter_duplicate_records(repeats.ANCHOR_DTYPE, iter(batches))
    )

    key_counts = Counter(records["key"].tolist())
    expected = [record for record in records.tolist() if key_counts[record[0]] > 1]
    assert [
        tuple(row.values()) for row in duplicates.sort_by("doc").to_pylist()
    ] == expected


def test_streams_hot_key_records_without_buffering():
    key_batches = [[1, 2], [1, 3], [1], [4], [1, 2]]
    assert [
        len(batch) for batch in repeats._stream_duplicates(map(anchors, key_batches))
    ] == [0, 2, 1, 0, 3]
