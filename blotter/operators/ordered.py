"""Row numbering and running aggregates for groups too large for a single task.

A window function processes each window partition in one task. These operators instead
range-partition the sort order into slices of bounded size, compute within each slice, and carry one
summary row from each slice to the next.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from blotter.functions.literals import array_literal
from blotter.operators.joins import join_null_safe
from blotter.workspace import materialize, materialize_with_count, get_shared_dir

MAX_SLICE_ROWS = 2_000_000

# An aggregate function (F.sum, F.min or F.max) and the column to apply it to.
RunningAggregate = tuple[Callable[[Column | str], Column], Column | str]

_SLICE_COLUMN = "slice_no"
# `monotonically_increasing_id` stores the partition ID above this many bits of row offset.
_OFFSET_BITS = 33
# Expected number of sampled rows for a group that exactly fills a slice.
_SAMPLE_ROWS_PER_SLICE = 200


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    n_slices: int | None = None,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Add a global row number starting at 1. The output partitions follow the same sort order.

    With `distinct`, rows are deduplicated first. Duplicates land in the same slice, so this needs
    no extra shuffle.
    """
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    partitioned = rows.repartitionByRange(*([n_slices] if n_slices else []), *order_by)
    sorted_rows = (
        partitioned.distinct().orderBy(*order_by)
        if distinct
        else partitioned.sortWithinPartitions(*order_by)
    )
    # Checkpointing freezes the partitioning and, unlike writing a table, preserves partition order.
    with_ids = sorted_rows.withColumn(name, monotonically_increasing_id()).checkpoint()

    slice_no = shiftright(name, _OFFSET_BITS).cast("int")
    slice_sizes = dict(with_ids.groupBy(slice_no).count().collect())
    offsets, first_row_number = [], 1
    for partition_id in range(max(slice_sizes, default=0) + 1):
        offsets.append(first_row_number - (partition_id << _OFFSET_BITS))
        first_row_number += slice_sizes.get(partition_id, 0)
    offset = get(array_literal(offsets, "bigint"), slice_no)
    return with_ids.select((col(name) + offset).alias(name), *rows.columns)


def with_slice_numbers(
    rows: DataFrame, order_by: Sequence[Column | str], n_slices: int, name: str
) -> DataFrame:
    """Range-partition rows into roughly equal slices and materialize them with the slice number."""
    partitioned = rows.repartitionByRange(n_slices, *order_by)
    return materialize(partitioned.withColumn(name, spark_partition_id()))


def _add_null_safe(first: Column, second: Column) -> Column:
    return coalesce(first + second, first, second)


_MERGE_FUNCTIONS = {F.sum: _add_null_safe, F.min: least, F.max: greatest}


class OrderedGroups:
    """Running sums, minima and maxima over ordered groups of rows.

    `order_by` must be unique within a group. `before` and `after` accept `self.rows`, or any
    DataFrame derived from it by filtering and adding columns. If every group fits in one slice,
    they use plain window functions.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self.rows, self.n_rows = materialize_with_count(
            rows.withColumn(_SLICE_COLUMN, lit(0))
        )
        self._is_sliced = self.n_rows > MAX_SLICE_ROWS and self._has_large_group()
        if self._is_sliced:
            n_slices = 2 * math.ceil(self.n_rows / MAX_SLICE_ROWS)
            self.rows = with_slice_numbers(
                self.rows, [*keys, *order_by], n_slices, _SLICE_COLUMN
            )

    def before(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over the preceding rows in each group; null for the group's first row."""
        return self._running(rows, aggregates, asc)

    def after(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over the following rows in each group; null for the group's last row."""
        return self._running(rows, aggregates, desc)

    def _has_large_group(self) -> bool:
        """Detect large groups from a sample. This affects only the query plan, not the result."""
        fraction = min(1.0, _SAMPLE_ROWS_PER_SLICE / MAX_SLICE_ROWS)
        group_sizes = self.rows.sample(fraction, seed=0).groupBy(*self._keys).count()
        return not group_sizes.filter(
            col("count") > fraction * MAX_SLICE_ROWS / 2
        ).isEmpty()

    def _running(
        self,
        rows: DataFrame,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        partition_cols = [*self._keys, _SLICE_COLUMN]
        preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
        slice_window = preceding_frame.partitionBy(*partition_cols).orderBy(
            *map(direction, self._order)
        )
        result = rows.withColumns(
            {
                name: agg_func(value).over(slice_window)
                for name, (agg_func, value) in aggregates.items()
            }
        )
        if not self._is_sliced:
            return result

        group_window = preceding_frame.partitionBy(*self._keys).orderBy(
            direction(_SLICE_COLUMN)
        )
        carryover_cols = [
            agg_func(agg_func(value)).over(group_window).alias(name)
            for name, (agg_func, value) in aggregates.items()
        ]
        carryover = rows.groupBy(*partition_cols).agg(
            count("*").over(group_window).alias("n_slices_passed"),
            struct(*carryover_cols).alias("carried"),
        )
        # Only a group that continues from the adjacent slice has a carry-over, so there is at most
        # one row per slice.
        carryover = carryover.filter(col("n_slices_passed") > 0).drop("n_slices_passed")
        merged_cols = {
            name: _MERGE_FUNCTIONS[agg_func](col(name), col("carried")[name])
            for name, (agg_func, _) in aggregates.items()
        }
        joined = join_null_safe(result, broadcast(carryover), partition_cols, "left")
        return joined.withColumns(merged_cols).drop("carried")
