"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Suffixes are sorted most significant digit first, and only up to the minimum repeat length. Those
that still share a group at that depth are exactly the duplicate windows. A suffix is pruned as soon
as it is the only member of its group.

The first digit is the anchor (winnowing fingerprint) of the suffix's window, and a Spark shuffle
performs that pass. Unlike leading bytes, an anchor is shared by runs of consecutive suffixes, so
each run is shuffled as a single text segment. The remaining digits are the raw bytes, four at a
time, sorted within tasks, so hash collisions cannot affect the result.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    pmod,
    struct,
    xxhash64,
)

from blotter.llm.columns import assign_doc_keys, apply_text_edits
from blotter.llm.repeats import (
    ANCHOR_DTYPE,
    MAX_WINDOW,
    count_text_bytes,
    find_duplicate_records,
    winnow,
)
from blotter.llm.texts import (
    Batches,
    Columns,
    TextBatch,
    changes,
    read_uint64_windows,
    hash_ngrams,
    map_batches,
    map_texts,
    merge_ranges,
    build_struct_lists,
    concat_ranges,
    make_text_udf,
    flatten_struct_lists,
    with_byte_slices,
)
from blotter.workspace import materialize, materialize_measured, release

# Larger buckets are salted into parts to limit skew. The first occurrences from each part are then
# sorted again in another pass.
MAX_BUCKET_SEGMENTS = 1024

_DIGIT_BYTES = 4
_SEGMENT_SCHEMA = (
    "bucket bigint, n_parts bigint, doc bigint, start bigint, bytes binary"
)
_SORTED_SCHEMA = "doc bigint, start bigint, end bigint, n_parts bigint, bytes binary"
_RESULT_SCHEMA = """kept_bytes binary, n_bytes bigint, n_removed bigint,
    spans array<struct<start: bigint, end: bigint>>"""


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that also occurs earlier in the corpus.

    An earlier occurrence starts in a document with a smaller id, or at a smaller offset in the same
    document, and may overlap the later one. Matches never cross document boundaries and are found
    in the original input, not in the text left after removal.

    Adds `n_bytes`, `n_removed`, `spans` (the maximal removed ranges, as byte offsets) and
    `kept_bytes`, which is binary because a removal can split a multi-byte character. Null text is
    treated as empty, and long texts are not truncated. If ids are null or duplicated, rows are
    ordered by id (nulls last) and then text, so a duplicate row counts as a later occurrence.
    Output columns overwrite existing columns of the same name. Empty input gives an empty result.
    """
    if not 8 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"Need 8 <= min_bytes <= {MAX_WINDOW}.")
    rows = assign_doc_keys(docs, id_col, text_col)
    segments = initial_segments = _find_candidate_segments(rows, min_bytes)
    is_pending, removed_dfs = col("n_parts") > 1, []
    while True:
        pass_result, metrics = materialize_measured(
            _sort_buckets(segments, min_bytes), n_pending=count_if(is_pending)
        )
        removed_dfs.append(
            pass_result.filter(~is_pending).select("doc", "start", "end")
        )
        if not metrics["n_pending"]:
            break
        segments = pass_result.filter(is_pending).withColumns(
            {
                "bucket": xxhash64("bytes"),
                "n_parts": ceil(col("n_parts") / MAX_BUCKET_SEGMENTS),
            }
        )
    release(initial_segments)
    return apply_text_edits(
        rows,
        reduce(DataFrame.union, removed_dfs),
        make_text_udf(_remove_byte_spans, _RESULT_SCHEMA),
    )


def _find_candidate_segments(rows: DataFrame, depth: int) -> DataFrame:
    """Return the runs of suffixes with a duplicated anchor, and the bytes their windows cover."""
    gram = 8 * max(1, depth // 24)
    n_expected = count_text_bytes(rows) * 2 / (depth - gram + 2)
    anchors = find_duplicate_records(
        rows, partial(_extract_anchors, gram, depth), ANCHOR_DTYPE, n_expected
    )
    part_counts = anchors.groupBy("key").agg(
        ceil(count("*") / MAX_BUCKET_SEGMENTS).alias("n_parts")
    )
    skewed_keys = materialize(part_counts.filter(col("n_parts") > 1))

    anchor = struct(
        "key", "start", "n_windows", coalesce("n_parts", lit(1)).alias("n_parts")
    )
    anchors_by_doc = (
        anchors.join(skewed_keys, "key", "left").repartition("doc").groupBy("doc")
    )
    candidates = rows.join(
        anchors_by_doc.agg(collect_list(anchor).alias("anchors")), "doc"
    )
    segments = materialize(
        map_texts(
            candidates.select("text", "doc", "anchors"),
            partial(_extract_segments, depth),
            _SEGMENT_SCHEMA,
        )
    )
    release(anchors, skewed_keys)
    return segments


def _extract_anchors(
    gram: int, depth: int, texts: TextBatch, docs: np.ndarray
) -> np.ndarray:
    hashes = hash_ngrams(read_uint64_windows(texts.data), gram // 8, step=8)
    return winnow(hashes, texts.bounds, docs, gram, depth)


def _extract_segments(
    depth: int, texts: TextBatch, docs: pa.Array, anchors: pa.Array
) -> Iterator[Columns]:
    row_indices, anchor_fields = flatten_struct_lists(anchors)
    starts = texts.bounds[row_indices] + anchor_fields["start"]
    segments = {
        "bucket": anchor_fields["key"],
        "n_parts": anchor_fields["n_parts"],
        "doc": docs.to_numpy()[row_indices],
        "start": anchor_fields["start"].astype(np.int64),
    }
    ends = starts + anchor_fields["n_windows"] + depth - 1
    return with_byte_slices(segments, "bytes", texts.data.tobytes(), starts, ends)


def _sort_buckets(segments: DataFrame, depth: int) -> DataFrame:
    """Sort the suffixes in each bucket and return the byte ranges to remove.

    Rows with `n_parts` above 1 are instead first occurrences within one part of a salted bucket,
    and need another pass.
    """
    salt = pmod(xxhash64("doc", "start"), "n_parts")
    salted = segments.withColumn("bucket", xxhash64("bucket", salt))

    def sort_partition(batches: Batches) -> Batches:
        for batch in _align_batches_to_buckets(batches):
            yield from map(pa.record_batch, _sort_segments(batch, depth))

    sorted_segments = salted.repartition("bucket").sortWithinPartitions(
        "bucket", "doc", "start"
    )
    return map_batches(sorted_segments, sort_partition, _SORTED_SCHEMA)


def _align_batches_to_buckets(batches: Batches) -> Batches:
    """Rebatch the rows so that no bucket is split across batches."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        buckets = batch["bucket"].to_numpy()
        if last_bucket_start := int(buckets.searchsorted(buckets[-1])):
            yield batch[:last_bucket_start]
        carryover = [batch[last_bucket_start:]]
    yield from carryover


def _sort_segments(segments: pa.RecordBatch, depth: int) -> Iterator[Columns]:
    texts = TextBatch(segments["bytes"])
    buckets, n_parts, docs, segment_starts = (
        segments[name].to_numpy() for name in ("bucket", "n_parts", "doc", "start")
    )
    buckets = np.cumsum(changes(buckets))

    def to_doc_spans(
        row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Columns:
        shift = segment_starts[row_indices] - texts.bounds[row_indices]
        return {"doc": docs[row_indices], "start": starts + shift, "end": ends + shift}

    # Exact duplicates of an earlier segment are removed without sorting their suffixes.
    codes = segments["bytes"].dictionary_encode().indices.to_numpy()
    is_duplicate_segment = np.ones(len(texts), bool)
    is_duplicate_segment[np.unique(buckets << 32 | codes, return_index=True)[1]] = False

    n_suffixes = np.where(is_duplicate_segment, 0, np.diff(texts.bounds) - depth + 1)
    suffixes = concat_ranges(texts.bounds[:-1], n_suffixes)
    row_indices = np.repeat(np.arange(len(texts)), n_suffixes)
    is_duplicate_suffix = _mark_duplicate_suffixes(
        texts.data, suffixes, buckets[row_indices], depth
    )
    span_row_indices, starts, ends = merge_ranges(
        np.concatenate(
            [texts.bounds[:-1][is_duplicate_segment], suffixes[is_duplicate_suffix]]
        ),
        np.concatenate(
            [
                texts.bounds[1:][is_duplicate_segment],
                suffixes[is_duplicate_suffix] + depth,
            ]
        ),
        texts.bounds,
    )
    resolved = {
        "n_parts": np.ones_like(starts),
        "bytes": pa.nulls(len(starts), pa.binary()),
    }
    yield to_doc_spans(span_row_indices, starts, ends) | resolved

    is_pending = ~is_duplicate_suffix & (n_parts > 1)[row_indices]
    row_indices, starts = row_indices[is_pending], suffixes[is_pending]
    pending = to_doc_spans(row_indices, starts, starts + depth) | {
        "n_parts": n_parts[row_indices]
    }
    yield from with_byte_slices(
        pending, "bytes", texts.data.tobytes(), starts, starts + depth
    )


def _mark_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of suffixes whose first `depth` bytes match an earlier suffix in their group.

    Each pass splits the groups by the next digit. The sort is stable, so the earliest suffix stays
    first in its group.
    """
    windows = read_uint64_windows(data, ">")
    active = np.arange(len(suffixes))
    groups = groups.astype(np.uint64)
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = windows[suffixes[active] + offset] >> 8 * (
            8 - min(_DIGIT_BYTES, depth - offset)
        )
        keys = groups << 8 * _DIGIT_BYTES | digits
        order = np.argsort(keys, kind="stable")
        is_group_start = changes(keys[order])
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        active = active[order[is_tied]]
        groups = np.cumsum(is_group_start[is_tied], dtype=np.uint64)
    is_duplicate = np.zeros(len(suffixes), bool)
    is_duplicate[active[~changes(groups)]] = True
    return is_duplicate


def _remove_byte_spans(texts: TextBatch, removed: pa.Array) -> Columns:
    row_indices, spans = flatten_struct_lists(removed)
    text_starts = texts.bounds[row_indices]
    row_indices, starts, ends = merge_ranges(
        text_starts + spans["start"], text_starts + spans["end"], texts.bounds
    )
    text_starts = texts.bounds[row_indices]
    return {
        "kept_bytes": texts.without(starts, ends),
        "n_bytes": np.diff(texts.bounds),
        "n_removed": np.bincount(row_indices, ends - starts, len(texts)).astype(
            np.int64
        ),
        "spans": build_struct_lists(
            row_indices, len(texts), start=starts - text_starts, end=ends - text_starts
        ),
    }
