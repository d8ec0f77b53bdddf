"""Exact Jaccard self-join on word n-grams, using vertical partitioning.

The globally ordered shingles are partitioned into fragments. A pair's overlap is counted per
fragment, and the partial overlaps are summed (Rong et al., "Fast and scalable distributed set
similarity joins for big data analytics", ICDE 2017).

Candidate pairs come from prefix filtering: two similar sets must share one of their first, rarest
shingles. A shingle's posting list holds the documents that have it in their prefix. A document is a
lead (`is_lead`) in a posting list if enough of its shingles remain from that position to match a
set of its own size. The smaller of two similar sets always qualifies.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from blotter.llm.columns import assign_doc_keys, unpack_rows
from blotter.llm.shingles import build_shingle_sets, build_vertical_segments
from blotter.operators.components import connected_components, with_component
from blotter.workspace import (
    materialize,
    materialize_with_count,
    materialize_measured,
    release,
)

# Long posting lists are salted into blocks of about this many documents, each with its own join
# key. Once a list reaches MAX_BLOCKS, its blocks grow instead.
BLOCK_SIZE = 64
MAX_BLOCKS = 65_536
# Pivot passes continue while posting lists have more unresolved pairs per document than this.
SMALL_PAIR_THRESHOLD = 4

_MAX_TASK_LINKS = 10_000


class SimilarPairs(NamedTuple):
    """Similar pairs of representatives (`links`) and input rows with their representative."""

    links: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    *,
    n: int = 5,
    percent: int = 75,
    n_fragments: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, as `a, b, n_shared, n_union` with `a < b`.

    See `group_near_duplicates` for shingling and edge cases. Identical sets are represented by
    their first document; `members` is the input plus `n_shingles` and `representative`. A cluster
    of mutual near-duplicates yields a quadratic number of pairs, so prefer `group_near_duplicates`
    when only the groups are needed.
    """
    keyed_df, shingle_sets, segments = _prepare_join_inputs(
        docs, n, percent, n_fragments, id_col, text_col
    )
    postings = _build_prefix_postings(segments, percent)
    members = materialize(
        postings.join(_find_unresolved_posting_lists(postings)[0], "rank")
    )
    links = _verified(
        _generate_candidate_pairs(members, col("is_lead"), percent), segments, percent
    )
    result_cols = {"n_shingles": col("size"), "representative": col("representative")}
    return SimilarPairs(
        links, unpack_rows(keyed_df.join(shingle_sets, "doc"), result_cols)
    )


def group_near_duplicates(
    docs: DataFrame,
    *,
    n: int = 5,
    percent: int = 75,
    n_fragments: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Adds `n_shingles`, `component_id` (the smallest id in the component) and `is_first` (whether
    the document has that id).

    A document's shingle set holds all its distinct `n`-word sequences, without truncation. Shingles
    are ASCII-lowercased and compared by hash. Two documents are linked if their Jaccard similarity
    is at least `percent`. A text with fewer than `n` words is a single shingle; a text that is null
    or has no words is never linked.

    If ids are null, duplicated or not integers, rows are ordered by id (nulls last) and then text.
    `component_id` is then a row number in that order, and a duplicate row counts as a later copy.
    Output columns overwrite existing columns of the same name, and empty input returns an empty
    DataFrame.
    """
    keyed_df, shingle_sets, segments = _prepare_join_inputs(
        docs, n, percent, n_fragments, id_col, text_col
    )
    components = _find_components(segments, percent)
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    canonical_components = components.join(min_ids, "component").select(
        "node", col("least").alias("component")
    )
    labelled_df = materialize(
        with_component(shingle_sets, canonical_components, "representative")
    )
    release(shingle_sets, segments, components, min_ids)
    result_cols = {
        "n_shingles": col("size"),
        "component_id": col("component"),
        "is_first": col("component") == col("doc"),
    }
    return unpack_rows(keyed_df.join(labelled_df, "doc"), result_cols)


def _prepare_join_inputs(
    docs: DataFrame, n: int, percent: int, n_fragments: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    if n < 1 or n_fragments < 1 or not 0 < percent <= 100:
        raise ValueError("Need n >= 1, n_fragments >= 1 and 0 < percent <= 100.")
    keyed_df = assign_doc_keys(docs, id_col, text_col)
    shingle_sets = build_shingle_sets(keyed_df, n)
    return (
        keyed_df,
        shingle_sets,
        build_vertical_segments(keyed_df, shingle_sets, n, percent, n_fragments),
    )


def _find_components(segments: DataFrame, percent: int) -> DataFrame:
    """Find the similarity graph's connected components, skipping pairs already connected.

    A pivot pass compares each posting list only with its pivot (most typical) document, which
    connects a cluster of near-duplicates in linear work. Once few pairs are unresolved, or pivot
    passes stop making progress, a final pass compares all documents in a posting list that are
    still in different components.
    """
    postings = _build_prefix_postings(segments, percent)
    components = postings.select(col("doc").alias("node"), "component").limit(0)
    link_dfs = []
    stale_dfs = []
    prev_n_unresolved = float("inf")
    while True:
        posting_lists, n_unresolved, n_postings = _find_unresolved_posting_lists(
            postings
        )
        if not n_unresolved:
            break
        members = materialize(postings.join(posting_lists, "rank"))
        release(*stale_dfs)
        is_final_pass = (
            n_unresolved <= SMALL_PAIR_THRESHOLD * n_postings
            or n_unresolved > 0.8 * prev_n_unresolved
        )
        is_probe = col("is_lead") if is_final_pass else col("doc") == col("pivot")
        new_links, n_new_links = materialize_with_count(
            _verified(
                _generate_candidate_pairs(members, is_probe, percent), segments, percent
            ).select("a", "b")
        )
        link_dfs.append(new_links)
        if n_new_links:
            release(components)
            components = connected_components(
                reduce(DataFrame.union, link_dfs), _MAX_TASK_LINKS
            )
        stale_dfs = [posting_lists, members]
        prev_n_unresolved = n_unresolved
        if is_final_pass:
            break
        remaining_postings = (
            members.filter(~is_probe).select(postings.columns).drop("component")
        )
        postings = with_component(remaining_postings, components, "doc")
    release(posting_lists, *stale_dfs, *link_dfs)
    return components


def _build_prefix_postings(segments: DataFrame, percent: int) -> DataFrame:
    """Return a row per prefix shingle: one from which at least `percent` of the set remains."""
    size, n_remaining = col("size"), col("rest")
    n_prefix = n_remaining - expr(f"({percent} * size + 99) div 100") + 1
    prefix = posexplode(F.slice("ranks", 1, n_prefix.cast("int"))).alias(
        "n_passed", "rank"
    )
    return (
        segments.filter(n_prefix > 0)
        .select("doc", "size", "rest", prefix)
        .select("rank", "doc", "size", (n_remaining - col("n_passed")).alias("rest"))
        .withColumn("is_lead", (100 + percent) * n_remaining >= 2 * percent * size)
        .withColumn("component", col("doc"))
    )


def _find_unresolved_posting_lists(postings: DataFrame) -> tuple[DataFrame, float, int]:
    """Return posting lists that could link components, with unresolved pair and posting totals.

    `main` is a list's largest component, and pairs within it are already resolved. Lists with the
    same documents are deduplicated, keeping the first.
    """
    pivot_score = struct((col("rest") / col("size")).alias("share"), "doc")
    component_stats = postings.groupBy("rank", "component").agg(
        count("*").alias("n"),
        count_if("is_lead").alias("n_leads"),
        F.max(pivot_score).alias("best"),
        bit_xor(xxhash64("doc")).alias("signature"),
    )
    posting_lists = component_stats.groupBy("rank").agg(
        F.sum("n").alias("n_members"),
        F.sum("n_leads").alias("n_leads"),
        F.max(struct("n", "n_leads", "component")).alias("main"),
        F.max("best")["doc"].alias("pivot"),
        bit_xor("signature").alias("signature"),
    )
    n_members = col("n_members").cast("double")
    n_main_leads = col("main.n_leads")
    n_outside_main = n_members - col("main.n")
    n_unresolved = (
        col("n_leads") - n_main_leads
    ) * n_members + n_main_leads * n_outside_main
    deduplicated_lists = (
        posting_lists.withColumn("n_open", n_unresolved)
        .filter(col("n_open") > 0)
        .groupBy("signature", "n_members")
        .agg(F.min(struct("rank", "main", "pivot", "n_open")).alias("first"))
    )
    unresolved_lists, metrics = materialize_measured(
        deduplicated_lists.select("first.*", "n_members"),
        n_open=F.sum("n_open"),
        n_listed=F.sum("n_members"),
    )
    return unresolved_lists, metrics["n_open"], metrics["n_listed"]


def _generate_candidate_pairs(
    members: DataFrame, is_probe: Column, percent: int
) -> DataFrame:
    """Return pairs `a, b` of a probe and a posting list member that could link two components.

    A probe in a list's main component is joined only to documents outside that component. Any
    other probe is joined to the whole list.
    """
    in_main = col("component") == col("main.component")
    n_targets = col("n_members") - when(col("outsiders_only"), col("main.n")).otherwise(
        0
    )
    n_blocks = least(ceil(n_targets / BLOCK_SIZE), lit(MAX_BLOCKS))
    posting = struct("doc", "size", "rest", "component")
    join_keys = ["rank", "outsiders_only"]

    probes = members.filter(is_probe).withColumn("outsiders_only", in_main)
    block_ids = explode(sequence(lit(0), n_blocks - 1))
    probes = probes.select(*join_keys, block_ids.alias("block"), posting.alias("x"))
    outsiders_only_flags = when(in_main, lit([False])).otherwise(lit([False, True]))
    targets = members.withColumn("outsiders_only", explode(outsiders_only_flags))
    targets = targets.select(
        *join_keys, pmod(xxhash64("doc"), n_blocks).alias("block"), posting.alias("y")
    )

    x, y = col("x"), col("y")
    can_meet_threshold = _is_similar(
        least(x["rest"], y["rest"]), x["size"] + y["size"], percent
    )
    components_differ = x["component"] != y["component"]
    pairs = probes.join(targets, [*join_keys, "block"]).filter(
        components_differ & can_meet_threshold
    )
    doc_ids = x["doc"], y["doc"]
    return pairs.select(
        least(*doc_ids).alias("a"), greatest(*doc_ids).alias("b")
    ).distinct()


def _verified(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Sum each pair's per-fragment overlaps and keep the pairs that meet the Jaccard threshold."""
    segments_a, segments_b = (
        segments.select(
            col("doc").alias(side),
            "fragment",
            col("size").alias(f"size_{side}"),
            col("ranks").alias(f"ranks_{side}"),
        )
        for side in "ab"
    )
    partial_overlap = F.size(array_intersect("ranks_a", "ranks_b"))
    overlaps = (
        pairs.join(segments_a, "a")
        .join(segments_b, ["b", "fragment"])
        .groupBy("a", "b", (col("size_a") + col("size_b")).alias("both_sizes"))
        .agg(F.sum(partial_overlap).alias("n_shared"))
    )
    n_shared = col("n_shared")
    total_size = col("both_sizes")
    similar_pairs = overlaps.filter(_is_similar(n_shared, total_size, percent))
    return similar_pairs.select(
        "a", "b", "n_shared", (total_size - n_shared).alias("n_union")
    )


def _is_similar(n_shared: Column, total_size: Column, percent: int) -> Column:
    return 100 * n_shared >= percent * (total_size - n_shared)
