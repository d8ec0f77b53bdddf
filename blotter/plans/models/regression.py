"""Poisson regression of case counts per census block on population and income."""

import math
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    bool_or,
    col,
    count,
    floor,
    lit,
    log,
    struct,
    zeroifnull,
)

from blotter.operators.totals import sum_counts
from blotter.plans.blocks.shapes import BlockShapes
from blotter.plans.lookups import income_by_zip
from blotter.plans.places import count_by_location
from blotter.sources.tables import Source, load, load_incidents
from blotter.workspace import materialize_measured

TERMS = ("intercept", "ln_population", "ln_income")

# Points in predictor space within this tolerance of a line are treated as collinear.
_DEGENERACY_TOLERANCE = 1e-10


def block_case_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the Poisson model `ln(cases) = a + b * ln(population) + c * ln(income)` over blocks.

    Includes every block with a geometry, a positive population and a positive ZIP income, in any
    city. The coefficients are null if the likelihood has no unique finite maximum.
    """
    incomes = income_by_zip(load(spark, source, "zip_income"))
    blocks = load(spark, source, "census_blocks").join(incomes, "zcta10")
    blocks = blocks.filter(
        col("geom").isNotNull() & (col("pop_2010") > 0) & (col("income") > 0)
    )
    shapes = BlockShapes(blocks)
    counts = sum_counts(
        shapes.index().join(count_by_location(load_incidents(spark, source))), "node"
    )

    # Blocks with equal predictors give the same fit as one weighted row with their mean count.
    by_predictors = shapes.hand_back(blocks, counts).groupBy(
        log("pop_2010").alias("u"), log("income").alias("v")
    )
    observations, metrics = materialize_measured(
        by_predictors.agg(
            avg(zeroifnull("n")).alias("label"), count("*").alias("weight")
        ),
        n_blocks=zeroifnull(F.sum("weight")),
    )
    coefficients = fit_poisson(observations) or [None] * len(TERMS)
    return spark.range(0, len(TERMS), 1, 1).select(
        lit(list(TERMS))[col("id")].alias("term"),
        lit(coefficients).cast("array<double>")[col("id")].alias("coefficient"),
        lit(metrics["n_blocks"]).cast("bigint").alias("n_blocks"),
    )


def fit_poisson(observations: DataFrame) -> list[float] | None:
    """Fit a Poisson regression of `label` on `u` and `v`, weighted by `weight`.

    Returns the intercept and slopes, or None if there is no unique finite solution.
    """
    if not _has_finite_fit(observations):
        return None
    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", maxIter=200, tol=1e-8
    )
    model = regression.fit(
        observations.withColumn("features", array_to_vector(array("u", "v")))
    )
    return [model.intercept, *model.coefficients.tolist()]


def _has_finite_fit(observations: DataFrame) -> bool:
    """Check that the maximum likelihood estimate is finite and unique.

    Returns False under separation or collinearity: some line passes through every point with cases
    and has no points on one of its sides. Tilting the linear predictor about such a line never
    lowers the likelihood.
    """
    point = struct("u", "v")
    has_cases = col("label") > 0
    min_point, max_point = (
        observations.filter(has_cases).agg(F.min(point), F.max(point)).first()
    )
    if min_point is None:
        return False
    du = col("u") - min_point.u
    dv = col("v") - min_point.v

    if min_point != max_point:
        cross_product = (max_point.u - min_point.u) * dv - (
            max_point.v - min_point.v
        ) * du
        spans_plane = bool_or(
            has_cases & (F.abs(cross_product) > _DEGENERACY_TOLERANCE)
        )
        on_both_sides = (F.min(cross_product) < -_DEGENERACY_TOLERANCE) & (
            F.max(cross_product) > _DEGENERACY_TOLERANCE
        )
        return observations.agg(spans_plane | on_both_sides).first()[0]

    # Only one point has cases, so it must lie strictly inside the convex hull of the others.
    angle = atan2(dv, du)
    quadrants = observations.filter((du != 0) | (dv != 0)).groupBy(
        floor(angle / (math.pi / 2))
    )
    angle_ranges = quadrants.agg(F.min(angle), F.max(angle)).collect()
    angles = sorted(bound for _, *bounds in angle_ranges for bound in bounds)
    if not angles:
        return False
    gaps = (b - a for a, b in pairwise([*angles, angles[0] + 2 * math.pi]))
    return max(gaps) < math.pi - _DEGENERACY_TOLERANCE
