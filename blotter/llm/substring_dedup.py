"""Deduplicate passages across documents using seed-and-extend matching.

1. Winnowing selects one n-gram per window as its anchor. Anchors that occur in at least two
   documents become seeds.
2. Each seed is joined to the earliest seed with the same anchor, so the number of pairs is linear
   in the number of copies. The match is then extended word by word in both directions.
3. Windows beyond the first mismatch may have a different source. They are matched in a second
   pass, using the full window text as the join key.
4. Overlapping or adjacent matches are merged into maximal repeats, which are then removed.

Hashes are only used to select seeds. Every match is verified against the actual words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    inline,
    lit,
    reverse,
    sequence,
    split,
    struct,
    transform,
    when,
)

from blotter.llm.columns import common_prefix_length, assign_doc_keys, apply_text_edits
from blotter.llm.repeats import (
    ANCHOR_DTYPE,
    MAX_WINDOW,
    count_text_bytes,
    find_duplicate_records,
    winnow,
)
from blotter.llm.texts import (
    Columns,
    TextBatch,
    WordBatch,
    changes,
    hash_ngrams,
    map_texts,
    merge_ranges,
    build_struct_lists,
    make_text_udf,
    flatten_struct_lists,
    with_byte_slices,
)
from blotter.workspace import materialize, release

_TYPICAL_WORD_BYTES = 6
_SEED_SCHEMA = "key bigint, doc bigint, start int, lead int, size int, is_source boolean, words binary"
_MATCH_COLUMNS = ("start", "end", "source_doc", "source_start")
_RESULT_SCHEMA = """text binary, n_words bigint, n_removed bigint,
    repeats array<struct<start: int, end: int, source_doc: bigint, source_start: int>>"""


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 13,
    anchor_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Passages are matched against the
    original input, not the deduplicated output, and repeats within a single document are kept.
    `anchor_words` only affects performance.

    Replaces the text column, preserving the whitespace of the remaining text, and adds `n_words`,
    `n_removed` and `repeats`: each passage's `start` and `end` word offsets, and the `source_doc`
    and `source_start` of its first occurrence. Null, empty and short texts are unchanged, and long
    texts are searched in full. If ids are null, duplicated or not integers, rows are ordered by id
    (nulls last) and text; `source_doc` is then a surrogate key in that order, and a duplicate row
    counts as a later copy. Output columns overwrite existing columns of the same name. Empty input
    returns an empty result.
    """
    if not 1 <= anchor_words <= min_words <= MAX_WINDOW:
        raise ValueError(f"Need 1 <= anchor_words <= min_words <= {MAX_WINDOW}.")
    rows = assign_doc_keys(docs, id_col, text_col)
    seeds = _find_seeds(rows, anchor_words, min_words)
    extended = materialize(_extend_seeds(seeds, min_words))
    release(seeds)

    is_long = col("end") - col("start") >= min_words
    matches = (
        extended.filter(is_long)
        .select("doc", *_MATCH_COLUMNS)
        .union(_match_remaining_windows(extended, min_words))
    )
    cross_doc_matches = matches.filter(col("source_doc") < col("doc"))
    return apply_text_edits(
        rows,
        cross_doc_matches,
        make_text_udf(_remove_matches, _RESULT_SCHEMA),
        text_col,
    )


def _find_seeds(rows: DataFrame, gram: int, window: int) -> DataFrame:
    """Return every occurrence of an anchor shared across documents, with the words of its windows."""
    n_expected = count_text_bytes(rows) / _TYPICAL_WORD_BYTES * 2 / (window - gram + 2)
    anchors = find_duplicate_records(
        rows, partial(_extract_anchors, gram, window), ANCHOR_DTYPE, n_expected
    )
    doc_ranges = anchors.groupBy("key").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last")
    )
    shared_keys = materialize(
        doc_ranges.filter(col("first") < col("last")).drop("last")
    )

    in_first_doc = (col("doc") == col("first")).alias("in_first")
    anchor = struct("key", "start", "n_windows", "lead", in_first_doc)
    anchors_by_doc = anchors.join(shared_keys, "key").repartition("doc").groupBy("doc")
    candidate_docs = rows.join(
        anchors_by_doc.agg(collect_list(anchor).alias("anchors")), "doc"
    )
    seeds = materialize(
        map_texts(
            candidate_docs.select("text", "doc", "anchors"),
            partial(_extract_seed_words, window),
            _SEED_SCHEMA,
        )
    )
    release(anchors, shared_keys)
    return seeds


def _extract_anchors(
    gram: int, window: int, texts: TextBatch, docs: np.ndarray
) -> np.ndarray:
    words = WordBatch(texts)
    return winnow(hash_ngrams(words.hashes(), gram), words.bounds, docs, gram, window)


def _extract_seed_words(
    window: int, texts: TextBatch, docs: pa.Array, anchors: pa.Array
) -> Iterator[Columns]:
    text_ids, anchor_cols = flatten_struct_lists(anchors)
    order = np.lexsort((anchor_cols["start"], anchor_cols["key"], text_ids))
    is_source = anchor_cols["in_first"].copy()
    is_source[order] &= changes(text_ids[order], anchor_cols["key"][order])

    words = WordBatch(texts)
    single_spaced, offsets = words.spaced()
    starts = words.bounds[text_ids] + anchor_cols["start"]
    sizes = anchor_cols["n_windows"].astype(np.int32) + window - 1
    seeds = {
        "key": anchor_cols["key"],
        "doc": docs.to_numpy()[text_ids],
        "start": anchor_cols["start"],
        "lead": anchor_cols["lead"].astype(np.int32),
        "size": sizes,
        "is_source": is_source,
    }
    return with_byte_slices(
        seeds, "words", single_spaced, offsets[starts], offsets[starts + sizes] - 1
    )


def _extend_seeds(seeds: DataFrame, window: int) -> DataFrame:
    """Match each seed against its anchor's earliest seed, collecting unmatched windows in `rest`."""
    source = struct("doc", "start", "lead", "words").alias("source")
    sources = seeds.filter("is_source").select("key", source)
    lead = col("lead")
    size = col("size")
    source_lead = col("source.lead")
    differs = (col("words") != col("source.words")) | (lead != source_lead)

    def split_if_different(words_col: str) -> Column:
        return when(differs, split(col(words_col).cast("string"), " "))

    def reversed_prefix(words_col: str, anchor_offset: Column) -> Column:
        return reverse(F.slice(words_col, 1, anchor_offset))

    def suffix(words_col: str, anchor_offset: Column) -> Column:
        return F.slice(words_col, anchor_offset + 1, F.size(words_col))

    left_match_length = common_prefix_length(
        reversed_prefix("own", lead), reversed_prefix("other", source_lead)
    )
    right_match_length = common_prefix_length(
        suffix("own", lead), suffix("other", source_lead)
    )
    pairs = (
        seeds.filter(~col("is_source"))
        .join(sources, "key")
        .withColumns(
            {
                "own": split_if_different("words"),
                "other": split_if_different("source.words"),
            }
        )
        .withColumn("left", when(differs, left_match_length).otherwise(lead))
        .withColumn("right", when(differs, right_match_length).otherwise(size - lead))
    )

    start = col("start")
    left = col("left")
    right = col("right")

    def is_unmatched(offset: Column) -> Column:
        return (offset < lead - left) | (offset + window > lead + right)

    def build_window(offset: Column) -> Column:
        words = concat_ws(" ", F.slice("own", offset + 1, window))
        return struct((start + offset).alias("start"), words.alias("words"))

    unmatched_offsets = F.filter(sequence(lit(0), size - window), is_unmatched)
    unmatched_windows = when(
        left + right < size, transform(unmatched_offsets, build_window)
    )
    return pairs.withColumn("rest", unmatched_windows).select(
        "doc",
        (start + lead - left).alias("start"),
        (start + lead + right).alias("end"),
        col("source.doc").alias("source_doc"),
        (col("source.start") + source_lead - left).alias("source_start"),
        "rest",
    )


def _match_remaining_windows(extended: DataFrame, window: int) -> DataFrame:
    """Match the windows left unmatched by seed extension against each other.

    If one occurrence of a window is unmatched then all are, because they were compared with the
    same source seed.
    """
    windows = extended.select("doc", inline("rest"))
    doc_ranges = windows.groupBy("words").agg(
        F.min(struct("doc", "start")).alias("source"), F.max("doc").alias("last")
    )
    sources = materialize(doc_ranges.filter(col("source.doc") < col("last")))
    return windows.join(sources, "words").select(
        "doc", "start", col("start") + window, "source.doc", "source.start"
    )


def _remove_matches(texts: TextBatch, matches: pa.Array) -> Columns:
    text_ids, repeats = _merge_overlapping_matches(*flatten_struct_lists(matches))
    words = WordBatch(texts)
    text_offsets = words.bounds[text_ids]
    starts = text_offsets + repeats["start"]
    ends = text_offsets + repeats["end"]
    range_text_ids, starts, ends = merge_ranges(starts, ends, words.bounds)
    next_word_starts = np.append(words.starts, len(texts.data))[ends]
    return {
        "text": texts.without(
            words.starts[starts],
            next_word_starts.clip(max=texts.bounds[range_text_ids + 1]),
        ),
        "n_words": np.diff(words.bounds),
        "n_removed": np.bincount(range_text_ids, ends - starts, len(texts)).astype(
            np.int64
        ),
        "repeats": build_struct_lists(text_ids, len(texts), **repeats),
    }


def _merge_overlapping_matches(
    text_ids: np.ndarray, matches: Columns
) -> tuple[np.ndarray, Columns]:
    """Merge overlapping matches with the same source document and shift, sorted by text and start."""
    shifts = matches["start"] - matches["source_start"]
    order = np.lexsort((matches["start"], shifts, matches["source_doc"], text_ids))
    text_ids, shifts = text_ids[order], shifts[order]
    matches = {name: values[order] for name, values in matches.items()}
    is_run_start = changes(text_ids, matches["source_doc"], shifts)
    is_run_start |= matches["start"] > np.roll(matches["end"], 1)
    repeats = {name: values[is_run_start] for name, values in matches.items()}
    repeats["end"] = matches["end"][np.roll(is_run_start, -1)]
    order = np.lexsort((repeats["start"], text_ids[is_run_start]))
    return text_ids[is_run_start], {
        name: values[order] for name, values in repeats.items()
    }
