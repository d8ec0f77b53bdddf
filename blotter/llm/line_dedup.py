"""Deduplication of repeated runs of lines, using a suffix array over line ids.

Only lines that occur more than once in the corpus get an id. A repeat cannot span a unique line, so
the suffix array only needs the runs of duplicate lines, and only the earliest of identical runs.
Its LCP intervals give, for each line, the longest run starting there that also starts earlier.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)

from blotter.llm.columns import assign_doc_keys, apply_text_edits
from blotter.llm.suffix_array import (
    build_lcp_array,
    find_longest_earlier_matches,
    build_suffix_array,
)
from blotter.llm.texts import (
    Columns,
    TextBatch,
    changes,
    merge_ranges,
    build_struct_lists,
    make_text_udf,
    flatten_struct_lists,
)
from blotter.workspace import materialize, release

_RESULT_SCHEMA = """text binary, n_lines bigint, n_removed bigint,
    repeats array<struct<at: bigint, length: bigint, source_doc: bigint, source_at: bigint>>"""


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = 1,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every run of lines that also starts earlier in the corpus.

    A run is removed if it has at least `min_lines` lines and either contains a letter or digit of
    any script or spans at least `min_bytes` of UTF-8, including internal line breaks. For example,
    a one-word footer is removed, but a single blank line or closing brace is kept. Lines are split
    on `\\n` and compared by 128-bit hash. "Earlier" means in a document with a smaller id, or above
    in the same document. Runs are detected on the original input, and the first occurrence of every
    line is kept.

    Overwrites the text column and adds `n_lines`, `n_removed` and `repeats`. For each maximal run,
    `repeats` holds its zero-based first line `at`, its `length`, and the `source_doc` and
    `source_at` of an earlier occurrence. Null and empty texts are unchanged and count as one line.
    Texts and runs have no length limit.

    If ids are null, duplicated or not integers, rows are ordered by id (nulls last) and then text.
    `source_doc` is then a row number in that order, and a duplicate row counts as a later copy.
    Output columns overwrite existing columns of the same name, and empty input returns an empty
    DataFrame.
    """
    keyed_df = assign_doc_keys(docs, id_col, text_col)
    runs = _find_duplicate_line_runs(keyed_df)
    earliest_runs = runs.groupBy("ids").agg(
        F.min(struct("doc", "first")).alias("source")
    )
    earliest_runs = materialize(earliest_runs)

    duplicate_runs = runs.join(earliest_runs, "ids").filter(
        struct("doc", "first") != col("source")
    )
    full_matches = duplicate_runs.select(
        "doc", "first", size("ids"), "source.doc", "source.first"
    )
    sequences = earliest_runs.select("source.*", "ids")
    repeats = find_longest_earlier_matches(
        build_lcp_array(build_suffix_array(sequences), sequences)
    ).union(full_matches)
    remove_runs_udf = make_text_udf(
        partial(_remove_line_runs, min_lines, min_bytes), _RESULT_SCHEMA
    )
    return apply_text_edits(keyed_df, repeats, remove_runs_udf, text_col)


def _find_duplicate_line_runs(keyed_df: DataFrame) -> DataFrame:
    """Return `doc, first, ids` for each maximal run of lines that are duplicated in the corpus."""
    exploded_df = keyed_df.select(
        "doc", posexplode(split("text", "\n")).alias("at", "line")
    )
    hash_cols = {name: xxhash64(lit(name), "line") for name in ("high", "low")}
    lines = materialize(exploded_df.withColumns(hash_cols).drop("line"))
    duplicate_hashes = lines.groupBy(*hash_cols).count().filter(col("count") > 1)
    line_ids = materialize(
        duplicate_hashes.select(*hash_cols, monotonically_increasing_id().alias("id"))
    )

    run_id = col("at") - row_number().over(Window.partitionBy("doc").orderBy("at"))
    ordered_ids = sort_array(collect_list(struct("at", "id")))["id"]
    runs = materialize(
        lines.join(line_ids, list(hash_cols))
        .withColumn("stretch", run_id)
        .groupBy("doc", "stretch")
        .agg(F.min("at").alias("first"), ordered_ids.alias("ids"))
        .drop("stretch")
    )
    release(lines, line_ids)
    return runs


def _remove_line_runs(
    min_lines: int, min_bytes: int, texts: TextBatch, matches: pa.Array
) -> Columns:
    newlines = np.flatnonzero(texts.data == ord("\n"))
    line_starts = np.sort(np.concatenate([texts.bounds[:-1], newlines + 1]))
    line_ends = np.sort(np.concatenate([newlines, texts.bounds[1:]]))
    row_offsets = newlines.searchsorted(texts.bounds) + np.arange(len(texts.bounds))

    row_indices, runs = flatten_struct_lists(matches)
    starts = row_offsets[row_indices] + runs["at"]
    ends = starts + runs["length"]
    n_bytes = line_ends[ends - 1] - line_starts[starts]
    alnum_lines = _find_alphanumeric_lines(texts, line_starts)
    has_alnum = alnum_lines.searchsorted(ends) > alnum_lines.searchsorted(starts)
    to_remove = np.flatnonzero(
        (runs["length"] >= min_lines) & (has_alnum | (n_bytes >= min_bytes))
    )
    to_remove = to_remove[np.argsort(starts[to_remove])]
    maximal_runs = to_remove[changes(ends[to_remove])]

    merged_row_indices, starts, ends = merge_ranges(
        starts[maximal_runs], ends[maximal_runs], row_offsets
    )
    # Remove each run's trailing newline too, or the preceding newline if the run ends the text.
    shift = (ends == row_offsets[merged_row_indices + 1]).astype(np.int64)
    byte_starts = np.maximum(
        line_starts[starts] - shift, texts.bounds[merged_row_indices]
    )
    repeats = {name: values[maximal_runs] for name, values in runs.items()}
    return {
        "text": texts.without(byte_starts, line_ends[ends - 1] + 1 - shift),
        "n_lines": np.diff(row_offsets),
        "n_removed": np.bincount(merged_row_indices, ends - starts, len(texts)).astype(
            np.int64
        ),
        "repeats": build_struct_lists(row_indices[maximal_runs], len(texts), **repeats),
    }


def _find_alphanumeric_lines(texts: TextBatch, line_starts: np.ndarray) -> np.ndarray:
    offsets = np.append(line_starts, len(texts.data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(texts.data)]
    lines = pa.Array.from_buffers(pa.large_string(), len(line_starts), buffers)
    return np.flatnonzero(pc.match_substring_regex(lines, r"[\p{L}\p{N}]"))
