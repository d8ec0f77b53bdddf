"""Derived columns and predicates for raw incident records, shared by all jobs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    get,
    lit,
    trim,
    trunc,
    upper,
)

from blotter.functions.parsing import parse_day, parse_integer, parse_number

# Substring that identifies an aggravated assault in an offence description.
AGGRAVATED_ASSAULT = "AGGRAVATED ASSAULT"
# Statuses of cases that are still open.
OPEN_STATUSES = ("Invest Cont", "UNK")
# Victim age groups from youngest to oldest, followed by the label for missing or invalid ages.
AGE_GROUPS = ("Children", "Young Adult", "Adult", "Elderly", "Unknown")
PLURAL_AGE_GROUPS = ("Children", "Young Adults", "Adults", "Elderly", "Unknown")
# Inclusive lower bound of each age group after the first.
AGE_GROUP_LOWER_BOUNDS = (18, 25, 65)
# The `op` value of a change event that deletes a record.
DELETE = "delete"


def age_group(
    labels: Sequence[str] = AGE_GROUPS,
    lower_bounds: Sequence[int] = AGE_GROUP_LOWER_BOUNDS,
) -> Column:
    """Return the victim's age group. Zero and negative ages fall into the youngest group."""
    if len(labels) != len(lower_bounds) + 2:
        raise ValueError(
            "Give one label per age group, and a last one for unreadable ages."
        )
    *group_labels, unknown_label = map(lit, labels)
    age = parse_integer("vict_age")
    group_index = sum((age >= bound).cast("int") for bound in lower_bounds)
    return coalesce(get(array(*group_labels), group_index), unknown_label)


def offence_contains(phrase: str = AGGRAVATED_ASSAULT) -> Column:
    """Check whether the offence description contains `phrase` (case- and whitespace-sensitive)."""
    return col("crm_cd_desc").contains(phrase)


def is_closed(open_statuses: Sequence[str] = OPEN_STATUSES) -> Column:
    """Check whether the case has a non-null status that is not in `open_statuses`. Never null."""
    status = col("status_desc")
    return status.isNotNull() & ~status.isin(*open_statuses)


def is_delete() -> Column:
    """Check whether a change event is a delete."""
    return col("op") == DELETE


def occurrence_day() -> Column:
    """Return the date of the offence, or null if it cannot be parsed."""
    return parse_day("date_occ")


def occurrence_year() -> Column:
    """Return the year of the offence, or null if the date cannot be parsed."""
    return F.year(occurrence_day())


def occurrence_month() -> Column:
    """Return the offence date truncated to the month, or null if it cannot be parsed."""
    return trunc(occurrence_day(), "month")


def date_contains_year(year: int) -> Column:
    """Check whether the raw occurrence date contains `year`, even if it is not a valid date."""
    return col("date_occ").contains(str(year))


def reporting_delay_days() -> Column:
    """Return the number of calendar days from occurrence to report."""
    return datediff(parse_day("date_rptd"), occurrence_day())


def area() -> Column:
    """Return the police area name, trimmed and uppercased."""
    return upper(trim("area_name"))


def division() -> Column:
    """Return the join key for the area's station: the area name, uppercased but not trimmed."""
    return upper("area_name")


def coordinates() -> dict[str, Column]:
    """Return `lon` and `lat` parsed as doubles, in a dict to unpack as keyword arguments."""
    return {"lon": parse_number("lon"), "lat": parse_number("lat")}


def has_raw_coordinates() -> Column:
    """Check that neither raw coordinate is the string `0`, the sentinel for a missing value."""
    return (col("lon") != "0") & (col("lat") != "0")


def has_numeric_coordinates() -> Column:
    """Check that both parsed coordinates are non-null, without validating their range."""
    return col("lon").isNotNull() & col("lat").isNotNull()


def has_valid_location(lon: Column | None = None, lat: Column | None = None) -> Column:
    """Check that both parsed coordinates are non-zero and within valid ranges. Never null."""
    lon = col("lon") if lon is None else lon
    lat = col("lat") if lat is None else lat
    is_valid = (lon != 0) & (lat != 0) & (F.abs(lon) <= 180) & (F.abs(lat) <= 90)
    return coalesce(is_valid, lit(False))
