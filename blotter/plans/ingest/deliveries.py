"""Load and validate raw CSV deliveries of incident records line by line.

Empty lines and headers are skipped anywhere in a file. Fields map to the extract columns by
position, regardless of the header, and an invalid line never affects other lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, struct, when

from blotter.functions import csv_lines
from blotter.operators.rows import ROW_KEY, project_once, with_row_key
from blotter.schema import INCIDENT_COLUMNS
from blotter.sources.files import Location
from blotter.sources.parquet import write_table
from blotter.sources.tables import Source, load
from blotter.workspace import materialize, resolve_output_dir


def classify_line() -> Column:
    """Classify `line_text` as `skipped`, `malformed`, `no_dr_no` or `loaded`."""
    line = col("line_text")
    return (
        when((line == "") | csv_lines.is_header(line, INCIDENT_COLUMNS), "skipped")
        .when(~csv_lines.is_well_formed(line, len(INCIDENT_COLUMNS)), "malformed")
        .when(line.startswith(",") | line.startswith('"",'), "no_dr_no")
        .otherwise("loaded")
    )


def csv_extract_load(
    spark: SparkSession, source: Source, *, out: Location | None = None
) -> DataFrame:
    """Load raw CSV deliveries into the extract schema and quarantine invalid lines.

    Overwrites two tables in `out/csv_load`: `incidents` holds the loaded records, and `quarantine`
    the rejected lines with their reasons. Returns every non-skipped line with its outcome and fields.
    """
    outcome = col("outcome")
    line = col("line_text")
    lines_df = load(spark, source, "extract_lines")
    classified_df = project_once(
        lines_df, *lines_df.columns, outcome=classify_line()
    ).filter(outcome != "skipped")
    fields = when(outcome != "malformed", csv_lines.split_fields(line))
    field_cols = [
        get("fields", index).alias(name) for index, name in enumerate(INCIDENT_COLUMNS)
    ]
    parsed_df = materialize(
        project_once(classified_df, *classified_df.columns, fields=fields)
        .withColumn("line_text", when(outcome != "loaded", line))
        .select(*classified_df.columns, *field_cols)
    )

    output_dir = resolve_output_dir(spark, out, "csv_load")
    write_table(
        parsed_df.filter(outcome == "loaded").select(*INCIDENT_COLUMNS),
        f"{output_dir}/incidents",
    )
    rejected_df = parsed_df.filter(outcome != "loaded").select(
        *lines_df.columns, outcome.alias("reason")
    )
    write_table(rejected_df, f"{output_dir}/quarantine")
    return parsed_df.select("line_id", "outcome", *INCIDENT_COLUMNS)


def csv_delivery_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit each delivered file's header and lines before it is merged by column position.

    `header_state` is `ok`, `different` or `missing`, based on the file's first line. `n_repeated`
    counts exact duplicate records within the file, excluding the first occurrence.
    """
    line = col("line_text")
    outcome = col("outcome")
    header_state = (
        when(~csv_lines.is_header(line, INCIDENT_COLUMNS), "missing")
        .when(csv_lines.header_matches_columns(line, INCIDENT_COLUMNS), "ok")
        .otherwise("different")
    )
    lines_df = project_once(
        with_row_key(load(spark, source, "extract_lines"), ["line_text"]),
        "file_name",
        *ROW_KEY,
        outcome=classify_line(),
        place=struct("line_no", "line_id", header_state.alias("header_state")),
    )
    # Pre-aggregate by line text to distribute a very large file across all tasks.
    line_counts_df = lines_df.groupBy(*ROW_KEY, "file_name", "outcome").agg(
        count("*").alias("n"), F.min("place").alias("place")
    )

    def sum_if(condition: Column, value: Column = col("n")) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    is_record = outcome.isin("loaded", "no_dr_no")
    return line_counts_df.groupBy("file_name").agg(
        F.min("place")["header_state"].alias("header_state"),
        F.sum("n").alias("n_lines"),
        sum_if(outcome == "skipped").alias("n_skipped"),
        sum_if(outcome == "malformed").alias("n_malformed"),
        sum_if(is_record).alias("n_records"),
        sum_if(is_record, col("n") - 1).alias("n_repeated"),
    )
