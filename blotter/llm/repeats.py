"""Shared first stage of duplicate detection: filter out keys that occur only once in the corpus.

A corpus has far more n-grams than rows, and nearly all are unique. Records are therefore shuffled
as binary packets, each holding one task's records for one fragment of the key range, and only the
duplicates are expanded into rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from blotter.llm.texts import (
    Batches,
    TextBatch,
    changes,
    iter_partition_chunks,
    map_batches,
    mix64,
    concat_ranges,
)
from blotter.workspace import materialize

# Approximate number of records a task keeps in memory, on either side of the shuffle.
FRAGMENT_RECORDS = 500_000
# Packets are about this many times the size of the stored texts, so scale the task count to match.
_TASKS_PER_PARTITION = 2

# An anchor is the n-gram selected for `n_windows` consecutive windows. The first window begins at
# `start`, and the n-gram itself begins `lead` tokens later.
ANCHOR_DTYPE = np.dtype(
    [("key", "i8"), ("doc", "i8"), ("start", "i4"), ("n_windows", "i2"), ("lead", "i2")]
)
MAX_WINDOW = 2**15 - 1

_PACKET_SCHEMA = "fragment bigint, data binary"
_SQL_TYPES = {8: "bigint", 4: "int", 2: "smallint"}
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def find_duplicate_records(
    rows: DataFrame,
    extract: Callable[[TextBatch, np.ndarray], np.ndarray],
    layout: np.dtype,
    n_expected: float,
) -> DataFrame:
    """Return all records whose `key` occurs more than once.

    `rows` must have `doc` and `text` columns, and `extract(texts, docs)` returns their records.
    `layout` is the record dtype and must include the integer fields `key` (a uniformly distributed
    hash) and `doc`. `n_expected` is the estimated record count, used only to size the fragments.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_fragments = max(1, math.ceil(n_expected / FRAGMENT_RECORDS))
    n_tasks = min(n_fragments, _TASKS_PER_PARTITION * n_partitions)
    # Sort the input so that a retried task produces identical packets.
    texts = rows.select("text", "doc").sortWithinPartitions("doc")
    packets = map_batches(
        texts, partial(_serialize_records, extract, n_fragments), _PACKET_SCHEMA
    )
    schema = ", ".join(
        f"{name} {_SQL_TYPES[layout[name].itemsize]}" for name in layout.names
    )
    # Partition by id, because hash partitioning on so few keys would cause heavy skew.
    partitioned = packets.repartitionById(n_tasks, col("fragment").cast("int"))
    sorted_packets = partitioned.sortWithinPartitions("fragment")
    return materialize(
        map_batches(sorted_packets, partial(_filter_duplicate_records, layout), schema)
    )


def count_text_bytes(rows: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return rows.agg(F.sum(octet_length("text"))).first()[0] or 0


def winnow(
    hashes: np.ndarray, bounds: np.ndarray, docs: np.ndarray, gram: int, window: int
) -> np.ndarray:
    """Select the n-gram with the minimum hash as each window's anchor, taking the leftmost on ties.

    The selection depends only on the window's contents, so identical windows have the same anchor
    at the same offset (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003).
    """
    rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width, span = window - gram + 1, 1
    while span < width:
        step = min(span, width - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step

    window_starts = concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - window + 1, 0)
    )
    run_starts = np.flatnonzero(changes(rolling_min[window_starts]))
    starts = window_starts[run_starts]
    positions = (rolling_min[starts] & _POSITION_MASK).view(np.int64)
    text_ids = bounds.searchsorted(starts, "right") - 1

    anchors = np.empty(len(starts), ANCHOR_DTYPE)
    anchors["key"] = mix64(hashes[positions]).view(np.int64)
    anchors["doc"] = docs[text_ids]
    anchors["start"] = starts - bounds[text_ids]
    anchors["n_windows"] = np.diff(run_starts, append=len(window_starts))
    anchors["lead"] = positions - starts
    return anchors


def _serialize_records(
    extract: Callable[[TextBatch, np.ndarray], np.ndarray],
    n_fragments: int,
    batches: Batches,
) -> Batches:
    extracted = (
        extract(texts, docs.to_numpy())
        for texts, docs in iter_partition_chunks(batches)
    )
    for records in _buffer_records(extracted, FRAGMENT_RECORDS):
        yield _build_packets(records, _assign_fragments(records, n_fragments))


def _build_packets(records: np.ndarray, fragments: np.ndarray) -> pa.RecordBatch:
    """Build one packet per fragment, transposing the bytes so that ids and offsets compress well.

    A larger corpus produces more and smaller packets, so packets of equal size are built in a
    single vectorized step.
    """
    order = np.argsort(
        fragments.astype(np.min_scalar_type(fragments.max())), kind="stable"
    )
    starts = np.flatnonzero(changes(fragments[order]))
    sizes = np.diff(starts, append=len(records))
    record_bytes = records.view(np.uint8).reshape(len(records), -1)
    batches = []
    for size in np.unique(sizes).tolist():
        indices = order[starts[sizes == size, None] + np.arange(size)]
        buffer = pa.py_buffer(record_bytes.take(indices, axis=0).swapaxes(1, 2).ravel())
        data = pa.Array.from_buffers(
            pa.binary(size * record_bytes.shape[1]), len(indices), [None, buffer]
        )
        columns = {"fragment": fragments[indices[:, 0]], "data": data.cast(pa.binary())}
        batches.append(pa.record_batch(columns))
    return pa.concat_batches(batches)


def _deserialize_packets(
    layout: np.dtype, batches: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    """Decode the output of `_build_packets` into `(fragment, records)` chunks, in fragment order."""
    for batch in batches:
        fragments = batch["fragment"].to_numpy()
        for start, end in pairwise([*np.flatnonzero(changes(fragments)), len(batch)]):
            packets = batch["data"][start:end]
            sizes = pc.binary_length(packets).to_numpy() // layout.itemsize
            for size in np.unique(sizes):
                data = TextBatch(packets.filter(sizes == size)).data.reshape(
                    -1, layout.itemsize, size
                )
                yield fragments[start], data.swapaxes(1, 2).ravel().view(layout)


def _buffer_records(
    parts: Iterable[np.ndarray], min_records: int
) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        n_buffered += len(part)
        if n_buffered >= min_records:
            yield _flush_buffer(buffer)
            n_buffered = 0
    if n_buffered:
        yield _flush_buffer(buffer)


def _flush_buffer(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate the arrays and clear the list, so that records are not kept in memory twice."""
    combined = np.concatenate(parts)
    parts.clear()
    return combined


def _assign_fragments(records: np.ndarray, n_fragments: int) -> np.ndarray:
    """Return the fragment of each record, salting hot keys to reduce skew.

    If a key occurs four or more times in `records`, only two of its records go to the key's own
    fragment. The rest share a salt and go to an arbitrary fragment, where they are still detected
    as duplicates.
    """
    keys = records["key"].astype(np.uint64)
    order = np.argsort(keys)
    starts = np.flatnonzero(changes(keys[order]))
    sizes = np.diff(starts, append=len(keys))
    starts = starts[sizes >= 4]
    sizes = sizes[sizes >= 4]
    salts = mix64(records["doc"][order[starts]].view(np.uint64) + np.uint64(1))
    keys[order[concat_ranges(starts + 2, sizes - 2)]] += np.repeat(salts, sizes - 2)
    return ((keys >> 32) * np.uint64(n_fragments) >> 32).view(np.int64)


def _filter_duplicate_records(layout: np.dtype, batches: Batches) -> Batches:
    for _, parts in groupby(_deserialize_packets(layout, batches), itemgetter(0)):
        # Buffer twice the expected fragment size so that nearly every fragment is sorted only once.
        for duplicates in _stream_duplicates(
            _buffer_records(map(itemgetter(1), parts), 2 * FRAGMENT_RECORDS)
        ):
            columns = {
                name: np.ascontiguousarray(duplicates[name]) for name in layout.names
            }
            yield pa.record_batch(columns)


def _stream_duplicates(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield records as soon as their key has been seen twice.

    Every task may send a few records of a hot key to the same fragment. Only one entry per distinct
    key is retained between parts, so memory use does not grow with the number of duplicates.
    """
    pending = []
    duplicate_keys = np.empty(0, np.int64)
    for part in parts:
        records = np.concatenate([pending, part]) if len(pending) else part
        keys = np.concatenate([records["key"], duplicate_keys])
        order = np.argsort(keys)
        is_first = changes(keys[order])
        is_duplicate = np.arange(len(keys)) >= len(records)
        is_duplicate[order[~(is_first & np.roll(is_first, -1))]] = True
        yield records.compress(is_duplicate[: len(records)])
        pending = records.compress(~is_duplicate[: len(records)])
        duplicate_keys = keys[order[is_first & is_duplicate[order]]]
