"""Validate and split individual CSV lines.

Spark's CSV reader silently repairs stray quotes and pads short lines. Files that are merged by
column position need per-line validation instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A field is either quoted, with inner quotes doubled, or contains no quote or comma. Possessive
# quantifiers keep matching linear and avoid stack overflows on very long values.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def _normalize_column_name(name: Column) -> Column:
    return lower(trim(translate(name, f'"{BYTE_ORDER_MARK}', "")))


def is_header(line: Column, columns: Sequence[str]) -> Column:
    """Check whether the first field is the first column name, ignoring case, quotes and padding."""
    return _normalize_column_name(substring_index(line, ",", 1)) == columns[0]


def header_matches_columns(line: Column, columns: Sequence[str]) -> Column:
    """Check whether a header lists exactly `columns` in order, treating spaces as underscores."""
    names = transform(
        split(line, ","), lambda name: translate(_normalize_column_name(name), " ", "_")
    )
    return names == lit(list(columns))


def is_well_formed(line: Column, n_fields: int) -> Column:
    """Check whether a line has exactly `n_fields` fields with valid quoting."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{n_fields - 1}}}\z")


def split_fields(line: Column) -> Column:
    """Split a well-formed line into an array. Empty fields, quoted or not, become null."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return transform(fields, _unquote_field)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
