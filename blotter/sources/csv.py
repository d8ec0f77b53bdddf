"""Read and write CSV files with a header row, treating every value as a string."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
)

from blotter.schema import INCIDENT_COLUMNS
from blotter.sources.files import Location
from blotter.workspace import materialize

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is part of the value.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps alternative headers used by wider extracts to the standard column names.
HEADER_ALIASES = {"area": "area_cd", "part_1_2": "crm_class", "location": "address"}


def to_snake_case(header: str) -> str:
    """Convert a header to a snake_case column name, e.g. `Date Rptd ` to `date_rptd`."""
    return re.sub(r"\W+", "_", header).strip("_").lower() or "unnamed"


def make_names_unique(names: Sequence[str], reserved: Sequence[str] = ()) -> list[str]:
    """Return the names in order, adding a numeric suffix to any duplicate or reserved name."""
    used, result = set(reserved), []
    for name in names:
        candidate, suffix = name, 1
        while candidate in used:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used.add(candidate)
        result.append(candidate)
    return result


def read_csv(
    spark: SparkSession, path: Location, *, multi_line: bool | None = None
) -> DataFrame:
    """Read a CSV file or directory with headers as string columns with snake_case names.

    Files with line breaks inside quotes are not splittable and need one task each. If `multi_line`
    is None, it is inferred by an extra scan for lines with unbalanced quotes.
    """
    if multi_line is None:
        n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
        multi_line = not spark.read.text(str(path)).filter(n_quotes % 2 == 1).isEmpty()
    df = spark.read.options(**CSV_OPTIONS, multiLine=multi_line).csv(str(path))
    return df.toDF(*make_names_unique([to_snake_case(header) for header in df.columns]))


def read_extract(
    spark: SparkSession, path: Location, *, multi_line: bool | None = None
) -> DataFrame:
    """Read an incident extract. See `read_csv` for `multi_line`.

    The standard 20-column layout is mapped by position, ignoring the header. Any other layout is
    mapped by header and keeps all its columns, since deduplication compares entire rows.
    """
    df = read_csv(spark, path, multi_line=multi_line)
    if len(df.columns) == len(INCIDENT_COLUMNS):
        return df.toDF(*INCIDENT_COLUMNS)
    aliases = {old: new for old, new in HEADER_ALIASES.items() if new not in df.columns}
    return df.withColumnsRenamed(aliases)


def read_lookup(
    spark: SparkSession, path: Location, columns: Sequence[str]
) -> DataFrame:
    """Read a lookup table by header, or by position if its key column has a different name."""
    df = read_csv(spark, path)
    by_position = columns[0] not in df.columns and len(df.columns) == len(columns)
    return df.toDF(*columns) if by_position else df


def read_lines(spark: SparkSession, path: Location) -> DataFrame:
    """Read raw text files as `line_id, file_name, line_no, line_text`.

    A large file is read in several splits. IDs are consecutive within a split, so line numbers are
    derived from cumulative per-split counts, without shuffling a whole file into one partition.
    """
    lines = materialize(
        spark.read.text(str(path)).select(
            monotonically_increasing_id().alias("line_id"),
            "_metadata.file_path",
            "_metadata.file_name",
            "_metadata.file_block_start",
            col("value").alias("line_text"),
        )
    )
    split_keys = ["file_path", "file_block_start"]
    last_line_no = F.sum(count("*")).over(
        Window.partitionBy(split_keys[0]).orderBy(split_keys[1])
    )
    offsets = lines.groupBy(*split_keys).agg(
        (last_line_no - F.max("line_id")).alias("shift")
    )
    line_no = (col("line_id") + col("shift")).alias("line_no")
    return lines.join(offsets, split_keys).select(
        "line_id", "file_name", line_no, "line_text"
    )


def write_csv(df: DataFrame, path: Location) -> None:
    """Overwrite `path` with CSV files with headers, preserving commas, quotes and whitespace."""
    df.write.options(**CSV_OPTIONS).csv(str(path), mode="overwrite")
