"""Police area territories, learned from the locations of each area's past incidents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from blotter.figures import report
from blotter.functions.records import area
from blotter.operators.totals import sum_counts, count_by
from blotter.plans.places import select_located_rows
from blotter.sources.tables import Source, load
from blotter.workspace import materialize

# Cells per degree at each grid level, from a single global cell down to cells about 14 m wide.
RESOLUTIONS = (0, 1 / 4, 4, 64, 512, 8192)

_LOCATION_KEY = ["lon", "lat"]


def area_from_location(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the area at each location in the newer extract, to impute and validate area names.

    Trains on the older extract only. Reports accuracy on the newer rows that have an area name.
    Duplicate rows are counted separately.
    """
    train_rows = select_located_rows(
        load(spark, source, "incidents_a"), area=area()
    ).dropna()
    territories = learn_territories(count_by(train_rows, *_LOCATION_KEY, "area"))

    test_rows = select_located_rows(load(spark, source, "incidents_b"), area=area())
    test_counts = materialize(count_by(test_rows, *_LOCATION_KEY, "area"))
    n = col("n")
    has_area = col("area").isNotNull()
    locations = test_counts.groupBy(*_LOCATION_KEY).agg(
        F.sum(n).alias("n"), F.sum(when(has_area, 0).otherwise(n)).alias("n_unnamed")
    )
    predictions = materialize(
        predict_areas(locations.select(*_LOCATION_KEY), territories)
    )

    n_correct = F.sum(when(col("area") == col("predicted_area"), n).otherwise(0))
    labelled = test_counts.filter(has_area).join(predictions, _LOCATION_KEY, "left")
    report(accuracy=labelled.agg(try_divide(n_correct, F.sum(n))).first()[0])
    return locations.join(predictions, _LOCATION_KEY, "left")


def learn_territories(counts: DataFrame) -> DataFrame:
    """Return the most frequent `area` in each non-empty `cell` at every grid level.

    Expects `lon, lat, area, n`. Ties are broken by the count in the parent cell, then by area name.
    """
    cell_counts = materialize(
        sum_counts(_explode_grid_cells(counts), "cell", "parent", "area")
    )
    parent_counts = cell_counts.select(
        col("cell").alias("parent"), "area", col("n").alias("n_around")
    )
    sort_key = struct(-col("n"), -col("n_around"), "area")
    candidates = cell_counts.join(parent_counts, ["parent", "area"], "left")
    return candidates.groupBy("cell").agg(F.min(sort_key)["area"].alias("area"))


def predict_areas(locations: DataFrame, territories: DataFrame) -> DataFrame:
    """Return `predicted_area` for each distinct `lon, lat`, from its finest non-empty cell.

    Predictions propagate from parent to child cells, and only the finest level is joined to the
    locations. Each cell has a bounded number of children, so coarse levels create no hot join keys.
    """
    cells = (
        _explode_grid_cells(locations)
        .select("cell", "parent")
        .distinct()
        .join(territories, "cell", "left")
    )
    cells = materialize(cells)
    cell_areas, *finer_levels = (
        cells.filter(col("cell.grid") == level) for level in range(len(RESOLUTIONS))
    )
    for child_cells in finer_levels:
        parent_areas = cell_areas.select(
            col("cell").alias("parent"), col("area").alias("inherited")
        )
        cell_areas = child_cells.join(parent_areas, "parent").withColumn(
            "area", coalesce("area", "inherited")
        )
    matched = (
        locations.withColumn("cell", _grid_cell(len(finer_levels)))
        .join(cell_areas, "cell")
        .dropna(subset="area")
    )
    return matched.select(*_LOCATION_KEY, col("area").alias("predicted_area"))


def _grid_cell(level: int) -> Column:
    x, y = (floor(col(axis) * RESOLUTIONS[level]) for axis in _LOCATION_KEY)
    return struct(lit(level).alias("grid"), x.alias("x"), y.alias("y"))


def _explode_grid_cells(locations: DataFrame) -> DataFrame:
    """Explode each row into one per grid level, with its `cell` and the enclosing `parent` cell."""
    cells = [_grid_cell(level) for level in range(len(RESOLUTIONS))]
    cell_parent_pairs = [
        struct(cell.alias("cell"), parent.alias("parent"))
        for cell, parent in zip(cells, [lit(None), *cells])
    ]
    return locations.select("*", inline(array(*cell_parent_pairs)))
