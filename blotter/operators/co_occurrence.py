"""Count how often pairs of items co-occur in lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    when,
)

from blotter.operators.totals import sum_counts, count_by
from blotter.workspace import materialize, materialize_measured

# Lists longer than this are pruned and split across tasks before pairs are generated.
SHORT_LIST = 256


def find_frequent_pairs(lists: DataFrame, min_count: int) -> DataFrame:
    """Find the item pairs that co-occur in at least `min_count` arrays of the `items` column.

    Returns `item_1 < item_2` with the number of lists containing both items (`n_both`), each item
    (`n_1`, `n_2`) and any item (`n_lists`). Identical lists are deduplicated and weighted by their
    count, and pairs are aggregated map-side, so only distinct pairs are shuffled.
    """
    itemsets = lists.select(sort_array(array_distinct("items")).alias("items"))
    weighted_lists, metrics = materialize_measured(
        count_by(itemsets, "items").withColumn(
            "list_id", monotonically_increasing_id()
        ),
        n_lists=F.sum(when(array_size("items") > 0, col("n"))),
        n_long=count_if(array_size("items") > SHORT_LIST),
    )
    item_counts = sum_counts(
        weighted_lists.select("n", explode("items").alias("item")), "item"
    )
    frequent_items = materialize(item_counts.filter(col("n") >= min_count))

    is_short = array_size("items") <= SHORT_LIST
    suffixes = weighted_lists.filter(is_short).select("n", "items")
    if metrics["n_long"]:
        suffixes = suffixes.union(
            _split_long_lists(weighted_lists.filter(~is_short), frequent_items)
        )
    first_items = suffixes.select(
        "n",
        "items",
        posexplode(F.slice("items", 1, SHORT_LIST)).alias("position", "item_1"),
    )
    later_items = F.slice("items", col("position") + 2, array_size("items"))
    pairs = first_items.select("n", "item_1", explode(later_items).alias("item_2"))
    return (
        sum_counts(pairs, "item_1", "item_2", name="n_both")
        .filter(col("n_both") >= min_count)
        .join(frequent_items.toDF("item_1", "n_1"), "item_1")
        .join(frequent_items.toDF("item_2", "n_2"), "item_2")
        .withColumn("n_lists", lit(metrics["n_lists"]).cast("bigint"))
        .select("item_1", "item_2", "n_both", "n_1", "n_2", "n_lists")
    )


def _split_long_lists(long_lists: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Emit a suffix of each list every `SHORT_LIST` items, to spread pair generation across tasks.

    Infrequent items cannot be part of a frequent pair, so they are pruned first.
    """
    pruned_lists = (
        long_lists.select("list_id", "n", explode("items").alias("item"))
        .join(frequent_items, "item", "left_semi")
        .groupBy("list_id", "n")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    size = array_size("items")
    with_offsets = pruned_lists.withColumn(
        "start", explode(sequence(lit(1), size, lit(SHORT_LIST)))
    )
    n_partitions = long_lists.sparkSession.sparkContext.defaultParallelism
    repartitioned = with_offsets.repartition(n_partitions, "list_id", "start")
    return repartitioned.select(
        "n", F.slice("items", col("start"), size).alias("items")
    )
