"""Word n-gram (shingle) sets of documents, partitioned vertically for the Jaccard join.

Shingles are ordered globally by ascending frequency, and that order is split into fragments. A
segment holds one document's shingles within one fragment. Shingles unique to a document cannot
contribute to an overlap, so they are counted but not stored.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    lit,
    log2,
    percentile_approx,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
)

from blotter.llm.repeats import find_duplicate_records
from blotter.llm.texts import (
    Columns,
    TextBatch,
    WordBatch,
    changes,
    hash_ngrams,
    mix64,
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    make_text_udf,
)
from blotter.operators.joins import broadcast_if_small
from blotter.workspace import (
    materialize,
    materialize_with_count,
    materialize_measured,
    release,
)

_POSTING_DTYPE = np.dtype([("key", "i8"), ("doc", "i8")])
# Estimated size of a row with one or two numeric columns in a broadcast hash table.
_LOOKUP_ROW_BYTES = 64


def build_shingle_sets(rows: DataFrame, n: int) -> DataFrame:
    """Return `doc, size, representative` for each document's shingle set.

    The representative is the first document with an identical set, or the document itself if its
    set is empty.
    """
    fingerprint_udf = make_text_udf(
        partial(_fingerprint_shingle_sets, n), "size bigint, high bigint, low bigint"
    )
    sets = materialize(
        rows.select("doc", fingerprint_udf("text").alias("set")).select("doc", "set.*")
    )
    fingerprint_cols = ["size", "high", "low"]
    groups = sets.filter(col("size") > 0).groupBy(*fingerprint_cols)
    first_docs = groups.agg(F.min("doc").alias("first"), count("*").alias("n_copies"))
    first_docs = materialize(first_docs.filter(col("n_copies") > 1))
    representative = coalesce("first", "doc").alias("representative")
    members = materialize(
        sets.join(first_docs, fingerprint_cols, "left").select(
            "doc", "size", representative
        )
    )
    release(sets, first_docs)
    return members


def build_vertical_segments(
    rows: DataFrame, sets: DataFrame, n: int, min_percent: int, n_fragments: int
) -> DataFrame:
    """Return segments for the representatives that share at least `min_percent` of their shingles.

    The columns are `doc, size, fragment, ranks, rest`. `ranks` holds the sorted global ranks of the
    segment's shingles, and `rest` counts the document's shingles in this and all later fragments.
    """
    shared_postings, postings = _find_shared_postings(rows, sets, n, min_percent)
    counts = postings.groupBy("key").count().filter(col("count") > 1)
    frequency_bucket = shiftleft(floor(2 * log2("count")), 56)
    rank = frequency_bucket.bitwiseOR(shiftrightunsigned("key", 8))
    quantiles = [i / n_fragments for i in range(1, n_fragments + 1)]
    shingle_ranks, metrics = materialize_measured(
        counts.select("key", rank.alias("rank")),
        cuts=percentile_approx("rank", quantiles, 100),
    )
    boundaries = (metrics["cuts"] or [])[:-1]
    fragment = sum(
        ((col("rank") > boundary).cast("int") for boundary in boundaries), lit(0)
    )

    doc_window = Window.partitionBy("doc")
    segments = materialize(
        postings.join(shingle_ranks, "key")
        .repartition("doc")
        .groupBy("doc", "size", fragment.alias("fragment"))
        .agg(sort_array(collect_list("rank")).alias("ranks"))
        .withColumn(
            "rest", F.sum(size("ranks")).over(doc_window.orderBy(desc("fragment")))
        )
    )
    release(shared_postings, shingle_ranks)
    return segments


def _find_shared_postings(
    rows: DataFrame, sets: DataFrame, n: int, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized postings of shared shingles, and `doc, size, key` for candidates.

    A candidate is a document that shares at least `min_percent` of its shingles.
    """
    is_duplicate = col("doc") != col("representative")
    n_duplicates, n_shingles = sets.agg(count_if(is_duplicate), F.sum("size")).first()
    duplicates = broadcast_if_small(
        sets.filter(is_duplicate).select("doc"), n_duplicates * _LOOKUP_ROW_BYTES
    )
    deduplicated = rows.join(duplicates, "doc", "anti")
    postings = find_duplicate_records(
        deduplicated, partial(_extract_postings, n), _POSTING_DTYPE, n_shingles or 0
    )

    shared_counts = postings.groupBy("doc").count().join(sets, "doc")
    candidates, n_candidates = materialize_with_count(
        shared_counts.filter(100 * col("count") >= min_percent * col("size")).select(
            "doc", "size"
        )
    )
    return postings, postings.join(
        broadcast_if_small(candidates, n_candidates * _LOOKUP_ROW_BYTES), "doc"
    )


def _hash_distinct_shingles(n: int, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of each text's distinct shingles.

    A non-empty text with fewer than `n` words produces a single shingle.
    """
    words = WordBatch(texts, lower=True)
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that texts shorter than `n` words need no special case.
    padded_offsets = words.bounds + n * np.arange(len(words.bounds))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    n_shingles = np.maximum(n_words - n + 1, n_words > 0)
    hashes = hash_ngrams(padded, n)[concat_ranges(padded_offsets[:-1], n_shingles)]

    bounds = sizes_to_offsets(n_shingles)
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    text_ids = offsets_to_group_ids(bounds)
    is_first = changes(text_ids, hashes)
    return text_ids[is_first], hashes[is_first]


def _fingerprint_shingle_sets(n: int, texts: TextBatch) -> Columns:
    """Return the size and two independent checksums of each text's shingle set."""
    text_ids, hashes = _hash_distinct_shingles(n, texts)
    bounds = text_ids.searchsorted(np.arange(len(texts) + 1))
    high, low = (
        np.diff(sizes_to_offsets(values.view(np.int64))[bounds])
        for values in (hashes, mix64(hashes))
    )
    return {"size": np.diff(bounds), "high": high, "low": low}


def _extract_postings(n: int, texts: TextBatch, docs: np.ndarray) -> np.ndarray:
    text_ids, hashes = _hash_distinct_shingles(n, texts)
    postings = np.empty(len(text_ids), _POSTING_DTYPE)
    postings["key"], postings["doc"] = hashes.view(np.int64), docs[text_ids]
    return postings
