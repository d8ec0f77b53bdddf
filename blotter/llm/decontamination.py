"""Benchmark decontamination using an Aho-Corasick automaton.

Spark splits the benchmark's questions and answers into sliding windows of normalised words. An
automaton built from those windows is broadcast and scans each normalised text once, so the corpus
is not shuffled.
"""

import math
from collections import defaultdict
from functools import partial, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from blotter.llm.columns import (
    ascii_lower,
    assign_doc_keys,
    find_all_matches,
    pack_rows,
    unpack_rows,
)
from blotter.llm.texts import (
    Columns,
    TextBatch,
    WordBatch,
    merge_ranges,
    build_struct_lists,
    make_text_udf,
    flatten_struct_lists,
)
from blotter.workspace import materialize, materialize_measured, release

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_HITS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>"
)
_SCAN_SCHEMA = f"n_words bigint, n_hit bigint, hits {_HITS_SCHEMA}, items array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    max_automaton_bytes: int = 3_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_cols: tuple[str, ...] = ("text",),
) -> DataFrame:
    """Find benchmark passages in each document, ignoring ASCII case and punctuation.

    Each of `item_text_cols` (e.g. a question and its answer) is split into sliding windows of
    `window` words; a shorter text forms a single window. Adds these columns:

    - `n_words`: the number of words in the document.
    - `n_hit`: the number of words covered by any matching window.
    - `hits`: the maximal matched spans, with `start` and `end` in code points of the original text.
    - `items`: the sorted ids of the matched benchmark items, as strings.
    - `contaminated`: true if at least one word, and at least `min_percent` of all words, matched.

    An automaton uses about 70 bytes of memory per byte of window text. If the windows exceed
    `max_automaton_bytes`, they are split into shards with one scan each. The result is the same.

    Null and empty texts have no words in either input, and long texts are not truncated. Items with
    the same id are treated as one; an item with a null id still matches but is omitted from
    `items`. Document rows, including duplicates, are evaluated independently, and output columns
    overwrite existing columns of the same name. An empty benchmark matches nothing, and empty
    `docs` returns an empty DataFrame.
    """
    windows, metrics = materialize_measured(
        _extract_benchmark_windows(benchmark, window, item_col, item_text_cols),
        n_bytes=F.sum(octet_length(concat_ws(" ", "window", "item"))),
    )
    n_shards = max(1, math.ceil((metrics["n_bytes"] or 0) / max_automaton_bytes))
    shard_id = pmod(xxhash64("window", "item"), lit(n_shards))
    *other_shards, last_shard = (windows.filter(shard_id == i) for i in range(n_shards))

    if other_shards:
        packed_df = _accumulate_hits(
            assign_doc_keys(docs, id_col, text_col), other_shards
        )
    else:
        null_col = lit(None)
        packed_df = pack_rows(
            docs,
            text=col(text_col),
            hits=null_col.cast(_HITS_SCHEMA),
            items=null_col.cast("array<string>"),
        )
    scan_udf = make_text_udf(
        partial(_scan_texts, _broadcast_automaton(last_shard)), _SCAN_SCHEMA
    )
    release(windows)

    scan_result = col("found")
    items = array_union(scan_result["items"], coalesce("items", array()))
    n_hit = scan_result["n_hit"]
    n_words = scan_result["n_words"]
    result_cols = {
        "n_words": n_words,
        "n_hit": n_hit,
        "hits": scan_result["hits"],
        "items": sort_array(items),
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * n_words),
    }
    return unpack_rows(
        packed_df.withColumn("found", scan_udf("text", "hits")), result_cols
    )


def _extract_benchmark_windows(
    benchmark: DataFrame, window: int, item_col: str, text_cols: tuple[str, ...]
) -> DataFrame:
    texts = benchmark.select(
        col(item_col).cast("string").alias("item"),
        explode(array(*text_cols)).alias("text"),
    )
    items = texts.select(
        "item", find_all_matches(ascii_lower("text"), _WORD_PATTERN).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: concat_ws(" ", F.slice("words", start, window))
    )
    windows = items.filter(size("words") > 0).select(
        "item", explode(ngrams).alias("window")
    )
    return windows.distinct()


def _broadcast_automaton(windows: DataFrame) -> Broadcast:
    """Broadcast an automaton mapping windows to ids, plus each window's word count and items."""
    items_by_window = defaultdict(list)
    for item, window in windows.collect():
        items_by_window[window].append(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for window_id, window in enumerate(items_by_window):
        automaton.add_word(_decode_latin1(f" {window} ".encode()), window_id)
    automaton.make_automaton()
    window_lengths = np.array(
        [window.count(" ") + 1 for window in items_by_window], np.int64
    )
    return windows.sparkSession.sparkContext.broadcast(
        (automaton, window_lengths, list(items_by_window.values()))
    )


def _accumulate_hits(keyed_df: DataFrame, shards: list[DataFrame]) -> DataFrame:
    """Add `hits` and `items` from each shard in turn, so executors hold one automaton at a time."""
    hit_dfs = []
    for shard in shards:
        broadcast_automaton = _broadcast_automaton(shard)
        scan_result = make_text_udf(
            partial(_scan_texts, broadcast_automaton), _SCAN_SCHEMA
        )("text", lit(None).cast(_HITS_SCHEMA))
        scanned_df = keyed_df.select("doc", inline(array(scan_result)))
        hit_dfs.append(materialize(scanned_df.filter(col("n_hit") > 0)))
        broadcast_automaton.destroy()
    agg_exprs = [flatten(collect_list(name)).alias(name) for name in ("hits", "items")]
    return keyed_df.join(
        reduce(DataFrame.union, hit_dfs).groupBy("doc").agg(*agg_exprs), "doc", "left"
    )


def _scan_texts(shared: Broadcast, texts: TextBatch, earlier_hits: pa.Array) -> Columns:
    automaton, window_lengths, items_by_window = shared.value
    words = WordBatch(texts, _SEPARATORS, lower=True)
    normalised, word_offsets = words.spaced()
    matches = (
        automaton.iter(_decode_latin1(b" " + normalised)) if len(window_lengths) else ()
    )
    end_offsets, window_ids = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    ends = word_offsets.searchsorted(end_offsets)
    starts = ends - window_lengths[window_ids]
    row_indices = words.bounds.searchsorted(starts, "right") - 1
    within_row = ends <= words.bounds[row_indices + 1]

    items = [set() for _ in range(len(texts))]
    for row_index, window_id in set(
        zip(row_indices[within_row].tolist(), window_ids[within_row].tolist())
    ):
        items[row_index].update(items_by_window[window_id])

    earlier_row_indices, earlier_spans = flatten_struct_lists(earlier_hits)
    earlier_starts = words.bounds[earlier_row_indices] + earlier_spans["first_word"]
    row_indices, starts, ends = merge_ranges(
        np.concatenate([starts[within_row], earlier_starts]),
        np.concatenate([ends[within_row], earlier_starts + earlier_spans["n_words"]]),
        words.bounds,
    )
    return {
        "n_words": np.diff(words.bounds),
        "n_hit": np.bincount(row_indices, ends - starts, len(texts)).astype(np.int64),
        "hits": build_struct_lists(
            row_indices,
            len(texts),
            start=texts.characters(row_indices, words.starts[starts]),
            end=texts.characters(row_indices, words.ends[ends - 1]),
            first_word=starts - words.bounds[row_indices],
            n_words=ends - starts,
        ),
        "items": pa.array(
            [list(item_ids - {None}) for item_ids in items], pa.list_(pa.string())
        ),
    }


def _decode_latin1(data: bytes) -> str:
    return data.decode("latin-1")
