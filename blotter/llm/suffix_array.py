"""Distributed suffix array construction and repeat detection over sequences of ids.

Each sequence is a row `doc, first, ids` whose elements occupy positions `first, first + 1, ...` in
the document. A suffix is earlier than another if its `(doc, at)` is smaller.
"""

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    inline,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    struct,
    when,
)

from blotter.llm.columns import common_prefix_length
from blotter.operators.ordered import number_rows
from blotter.workspace import materialize, materialize_measured, release

# Adjacent suffixes per slice in the first pass, and the number of slices merged in each later pass.
SLICE_SIZE = 512

_TRAVERSAL_SCHEMA = """place bigint, doc bigint, at bigint, length bigint,
    source_doc bigint, source_at bigint, is_settled boolean"""


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes by prefix doubling and return `place, doc, first, at, length, rank`.

    Each pass sorts suffixes by their own rank and the rank `span` positions ahead, doubling the
    sorted prefix length. It appends an element to the `rank` of each suffix that is still tied, so
    resolved suffixes need no reranking and fully resolved sequences are skipped in later passes.
    Two ranks share their first `k` elements if the suffixes share their first `2^(k - 1)` ids.
    """
    suffixes = sequences.select(
        "doc",
        "first",
        size("ids").alias("size"),
        posexplode("ids").alias("offset", "id"),
    ).select(
        "doc",
        "first",
        (col("first") + col("offset")).alias("at"),
        (col("size") - col("offset")).alias("length"),
        array("id").alias("rank"),
        lit(True).alias("is_tied"),
    )
    window = Window.partitionBy("doc", "first")
    resolved_dfs = []
    materialized_dfs = []
    span = 1
    n_tied = 1
    while n_tied:
        next_rank = coalesce(lead("rank", span).over(window.orderBy("at")), array())
        rank_pairs = materialize(
            suffixes.withColumns(
                {"ahead": next_rank, "is_needed": F.max("is_tied").over(window)}
            )
        )
        new_ranks, n_tied = _rerank_pairs(rank_pairs.where("is_tied"), 2 * span)
        materialized_dfs += [rank_pairs, new_ranks]
        resolved_dfs.append(
            rank_pairs.where(~col("is_needed")).select(suffixes.columns)
        )

        active = rank_pairs.where("is_needed").drop("is_tied")
        reranked = active.join(new_ranks, ["rank", "ahead"], "left")
        updates = {
            "rank": concat("rank", coalesce("number", array())),
            "is_tied": coalesce("is_tied", lit(False)),
        }
        suffixes = reranked.withColumns(updates).select(suffixes.columns)
        span = 2 * span

    ranked = materialize(
        reduce(DataFrame.union, resolved_dfs, suffixes).drop("is_tied")
    )
    suffix_array = number_rows(ranked, ["rank", "doc", "at"], "place")
    release(ranked, *materialized_dfs)
    return suffix_array


def _rerank_pairs(tied_suffixes: DataFrame, depth: int) -> tuple[DataFrame, int]:
    """Return increasing ids for the distinct rank pairs, and the count of pairs still tied."""
    is_tied = (count("*") > 1) & (F.max("length") > depth)
    pairs = tied_suffixes.groupBy("rank", "ahead").agg(is_tied.alias("is_tied"))
    sorted_pairs = pairs.repartitionByRange("rank", "ahead").sortWithinPartitions(
        "rank", "ahead"
    )
    new_ranks, metrics = materialize_measured(
        sorted_pairs.withColumn("number", array(monotonically_increasing_id())),
        n_tied=count_if("is_tied"),
    )
    return new_ranks, metrics["n_tied"]


def build_lcp_array(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Compute the longest common prefix (LCP) length of each suffix and its sorted predecessor.

    Returns `place, doc, at, lcp`.
    """
    previous = suffixes.select(
        (col("place") + 1).alias("place"),
        struct("doc", "first", "at", "rank").alias("before"),
    )
    n_equal = common_prefix_length(col("rank"), coalesce("before.rank", array()))
    pairs = suffixes.join(previous, "place", "left").withColumn("n_equal", n_equal)
    lcp_from_ranks = when(col("rank") == col("before.rank"), col("length")).when(
        col("n_equal") <= 1, col("n_equal")
    )
    pairs = materialize(pairs.withColumn("lcp", lcp_from_ranks))
    computed = _compute_lcp_lengths(pairs.where(col("lcp").isNull()), sequences)
    return computed.union(pairs.where(col("lcp").isNotNull()).select(computed.columns))


def _compute_lcp_lengths(pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    """Compute exact LCPs for adjacent suffixes whose ranks bound the LCP within a factor of two.

    If two adjacent suffixes are still adjacent after advancing one position, their LCP is one more
    than that of the next pair. Only the last pair of each such chain needs its ids compared, for
    O(n log n) total work (Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array",
    CPM 2009).
    """
    diagonal = [col("doc"), col("before.doc"), col("at") - col("before.at")]
    chain_id = col("at") - row_number().over(
        Window.partitionBy(*diagonal).orderBy("at")
    )
    current = struct("doc", "first", "at").alias("own")
    chains = (
        pairs.withColumn("chain", struct(*diagonal[1:], chain_id))
        .groupBy("doc", "chain")
        .agg(
            max_by(struct(current, "before", "n_equal"), "at").alias("last"),
            collect_list(struct("place", "at")).alias("members"),
        )
        .select("members", "last.*")
        .withColumn("n_known", F.pow(2, col("n_equal") - 1).cast("int"))
    )
    for side in ("own", "before"):
        suffix = col(side)
        join_condition = (suffix["doc"] == col("doc")) & (
            suffix["first"] == col("first")
        )
        next_ids = F.slice(
            "ids", suffix["at"] - col("first") + col("n_known") + 1, "n_known"
        )
        joined = chains.join(sequences, join_condition)
        chains = joined.select(*chains.columns, next_ids.alias(f"{side}_ids"))

    lcp = col("n_known") + common_prefix_length(col("own_ids"), col("before_ids"))
    match_ends = chains.select("own.doc", "members", (col("own.at") + lcp).alias("end"))
    members = match_ends.select("doc", "end", inline("members"))
    return members.select("place", "doc", "at", (col("end") - col("at")).alias("lcp"))


def find_longest_earlier_matches(lcps: DataFrame) -> DataFrame:
    """Find the longest prefix of each suffix that also occurs at an earlier position.

    Returns `doc, at, length, source_doc, source_at`. Tasks collapse the LCP intervals within slices
    of the array. The few intervals that cross a slice boundary are deferred to the next pass, which
    merges many slices into one.
    """
    is_settled, match_dfs = col("is_settled"), []
    width, is_final_pass = SLICE_SIZE, False
    while True:
        traversed, metrics = materialize_measured(
            _traverse_lcp_slices(lcps, width, is_final_pass), last=F.max("place")
        )
        match_dfs.append(traversed.where(is_settled).drop("place", "is_settled"))
        if is_final_pass:
            return reduce(DataFrame.union, match_dfs)
        lcps = traversed.where(~is_settled).select(
            "place", "doc", "at", col("length").alias("lcp")
        )
        width *= SLICE_SIZE
        is_final_pass = (metrics["last"] or 0) < width


def _traverse_lcp_slices(lcps: DataFrame, width: int, is_final_pass: bool) -> DataFrame:
    def traverse_slice(entries: pd.DataFrame) -> pd.DataFrame:
        return _collapse_intervals(entries, is_final_pass)

    slices = lcps.withColumn("slice", expr(f"place div {width}")).groupBy("slice")
    return slices.applyInPandas(traverse_slice, _TRAVERSAL_SCHEMA)


def _collapse_intervals(entries: pd.DataFrame, is_final_pass: bool) -> pd.DataFrame:
    """Traverse the LCP intervals bottom-up using a stack.

    Two adjacent suffixes whose LCP is at least as long as the LCPs on either side are siblings in
    one interval. The later suffix is emitted with its longest match, and the earlier one stays on
    the stack to represent both.
    """
    entries = entries.sort_values("place")
    indices, docs, positions, lcps = (
        entries[name].tolist() for name in ("place", "doc", "at", "lcp")
    )
    records = list(zip(lcps, indices, zip(docs, positions)))
    stack, rows = [], []
    for lcp, index, suffix in records + [(0, 0, None)] * is_final_pass:
        while len(stack) > 1 and stack[-1][0] >= max(lcp, stack[-2][0]):
            (match_length, _, right), (outer_lcp, outer_index, left) = (
                stack.pop(),
                stack.pop(),
            )
            earlier, later = sorted((left, right))
            if match_length:
                rows.append((outer_index, *later, match_length, *earlier, True))
            stack.append((outer_lcp, outer_index, earlier))
        stack.append((lcp, index, suffix))
    if not is_final_pass:
        rows += [(index, *suffix, lcp, *suffix, False) for lcp, index, suffix in stack]
    return pd.DataFrame(rows)
