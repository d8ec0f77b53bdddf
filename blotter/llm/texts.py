"""NumPy representations of texts and words for vectorized processing inside Spark tasks.

A task processes one chunk of complete texts at a time. Bytes and words are indexed across the whole
chunk, and the range `bounds[i]:bounds[i + 1]` belongs to text `i`.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

# Sized to keep a task's scratch arrays in the CPU cache. A longer text gets its own chunk.
CHUNK_BYTES = 256 * 1024
# Per-row overhead added to each text's size, which caps the row count in chunks of short texts.
_ROW_BYTES = 256
_SLICES_AT_ONCE = 16_384

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITESPACE = b" \t\n\v\f\r"

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, np.ndarray | pa.Array]

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class TextBatch:
    """The UTF-8 bytes and offsets of an Arrow column. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def translated(self, table: bytes) -> np.ndarray:
        """Map every byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def characters(self, row_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the chunk to code point offsets within the given texts."""
        if not len(offsets):
            return offsets
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.bounds[row_indices]
        return (
            offsets
            - starts
            - continuations.searchsorted(offsets)
            + continuations.searchsorted(starts)
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each text with the given byte ranges removed. They must be sorted and disjoint."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        kept_bytes = self.data[
            np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        ]
        bounds = (
            self.bounds
            - sizes_to_offsets(ends - starts)[starts.searchsorted(self.bounds)]
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(kept_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


class WordBatch:
    """The words of a `TextBatch`, split on separator bytes, with optional ASCII lowercasing."""

    def __init__(
        self, texts: TextBatch, separators: bytes = WHITESPACE, lower: bool = False
    ):
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators)] = False
        self._inside = in_word = texts.translated(is_word_byte.tobytes()).view(bool)
        self._data = (
            texts.translated(bytes(range(256)).lower()) if lower else texts.data
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = self.starts.searchsorted(texts.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over eight-byte blocks."""
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) >> 3
        block_offsets = 8 * concat_ranges(np.zeros_like(n_blocks), n_blocks)
        blocks = read_uint64_windows(self._data)[
            np.repeat(self.starts, n_blocks) + block_offsets
        ]
        bounds = sizes_to_offsets(n_blocks)
        blocks[bounds[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
        blocks += block_offsets.view(np.uint64) * _STEP
        return np.add.reduceat(mix64(blocks), bounds[:-1]) + lengths.view(np.uint64)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Concatenate the words, each followed by a space. Return the bytes and word offsets."""
        lengths = self.ends - self.starts
        bounds = sizes_to_offsets(lengths + 1)
        in_word = np.ones(bounds[-1], bool)
        in_word[bounds[1:] - 1] = False
        output = np.full(bounds[-1], ord(" "), np.uint8)
        output[in_word] = self._data[self._inside]
        return output.tobytes(), bounds


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of 64-bit values."""
    combined = first * _MIX_1
    combined ^= combined >> 29
    combined += second
    return combined


def hash_ngrams(values: np.ndarray, n: int, step: int = 1) -> np.ndarray:
    """Hash the `n` values, `step` apart, starting at each position. Text boundaries are ignored."""
    padded = np.concatenate([values, np.zeros(n * step, np.uint64)])
    hashes = padded[: len(values)]
    for shift in range(step, n * step, step):
        hashes = combine_hashes(hashes, padded[shift : shift + len(values)])
    return mix64(hashes)


def read_uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at each offset as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to their boundary offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the groups' boundary offsets."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `start:start + size` into one array."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each text into `(row_indices, starts, ends)`."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    row_indices = bounds.searchsorted(starts, "right") - 1
    is_run_start = changes(row_indices) | (starts > np.roll(ends, 1))
    return (
        row_indices[is_run_start],
        starts[is_run_start],
        ends[np.roll(is_run_start, -1)],
    )


def with_byte_slices(
    columns: Columns, name: str, data: bytes, starts: np.ndarray, ends: np.ndarray
) -> Iterator[Columns]:
    """Add a column of slices of `data`, in batches to limit memory use when slices overlap."""
    for batch_start in range(0, len(starts), _SLICES_AT_ONCE):
        rows = slice(batch_start, batch_start + _SLICES_AT_ONCE)
        byte_slices = [
            data[start:end]
            for start, end in zip(starts[rows].tolist(), ends[rows].tolist())
        ]
        batch = {key: column[rows] for key, column in columns.items()}
        yield batch | {name: pa.array(byte_slices, pa.binary())}


def build_struct_lists(
    row_indices: np.ndarray, n_rows: int, **fields: np.ndarray
) -> pa.Array:
    """Build a list of structs for each row from elements sorted by row index."""
    bounds = row_indices.searchsorted(np.arange(n_rows + 1)).astype(np.int32)
    elements = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(bounds, elements)


def flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Invert `build_struct_lists`, returning row indices and fields. Null lists count as empty."""
    elements = lists.flatten()
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    fields = {
        field.name: values.to_numpy(zero_copy_only=False)
        for field, values in zip(elements.type, elements.flatten())
    }
    return offsets_to_group_ids(sizes_to_offsets(sizes)), fields


def limit_arrow_batch_size(spark: SparkSession, n_bytes: int = 3 * 2**20) -> None:
    """Limit Arrow batches sent to Python to `n_bytes`, unless the session already sets a limit.

    Spark's default is 64 MB, and both the JVM and the Python worker hold each batch and its result.
    The setting is not restored, because Spark only reads it at execution time. It does not affect
    results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, n_bytes)


def make_text_udf(func: Callable[..., Columns], schema: str) -> Callable[..., Column]:
    """Wrap `func(texts, *extra_columns)` in an Arrow UDF that returns one struct per text."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(func(*chunk))
            for chunk in iter_text_chunks(columns, CHUNK_BYTES)
        ]
        return pa.concat_batches(results).to_struct_array()

    return arrow_udf(process_batch, schema)


def map_texts(
    rows: DataFrame, func: Callable[..., Iterator[Columns]], schema: str
) -> DataFrame:
    """Return the rows yielded by `func(texts, *extra_columns)`. Text must be the first column."""

    def process_partition(batches: Batches) -> Batches:
        for chunk in iter_partition_chunks(batches):
            yield from map(pa.record_batch, func(*chunk))

    return map_batches(rows, process_partition, schema)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, releasing unused worker memory after each partition."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_unused_memory()

    return rows.mapInArrow(process_partition, schema)


def iter_partition_chunks(batches: Batches) -> Iterator[tuple]:
    """Yield `(texts, *extra_columns)` for each chunk of a partition whose first column is text."""
    for batch in batches:
        yield from iter_text_chunks(batch.columns, CHUNK_BYTES)


def iter_text_chunks(columns: Sequence[pa.Array], n_bytes: int) -> Iterator[tuple]:
    """Yield `(texts, *extra_columns)` in chunks of about `n_bytes` of the first column."""
    text, *extra_columns = columns
    chunk_starts = np.flatnonzero(
        changes(np.cumsum(np.diff(TextBatch(text).bounds) + _ROW_BYTES) // n_bytes)
    )
    release_unused_memory()
    for start, end in pairwise([0, *chunk_starts[1:].tolist(), len(text)]):
        yield TextBatch(text[start:end]), *(
            column[start:end] for column in extra_columns
        )
    release_unused_memory()


def release_unused_memory() -> None:
    """Release unused Arrow memory so that reused Python workers do not retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
