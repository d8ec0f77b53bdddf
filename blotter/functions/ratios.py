"""Ratio expressions that return null on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from blotter.functions.parsing import ColumnOrName, as_column


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator * 100`, or null if the denominator is zero."""
    return try_divide(numerator, denominator) * 100


def per_capita(amount: ColumnOrName, population: ColumnOrName) -> Column:
    """Return `amount / population`, or null if the population is not positive."""
    return when(as_column(population) > 0, try_divide(amount, population))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return an aggregate expression for the weighted mean; null if the total weight is zero."""
    return try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))
