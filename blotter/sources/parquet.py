"""Read and write Parquet tables."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from blotter.operators.ranking import top_n_by_group
from blotter.sources import files

# Always overwrite the whole table and write a _SUCCESS marker, regardless of cluster defaults.
OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def write_table(
    df: DataFrame,
    path: files.Location,
    *,
    partition_by: Sequence[str] = (),
    n_files: int | None = None,
) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the table as read back from storage.

    `n_files` compacts the output. It repartitions rather than coalesces, so upstream stages keep
    their parallelism.
    """
    output_df = df if n_files is None else df.repartition(n_files)
    writer = output_df.write.options(**OVERWRITE_OPTIONS).partitionBy(*partition_by)
    writer.parquet(str(path), mode="overwrite")
    return read_table(df.sparkSession, path, df.schema)


def append_rows(
    df: DataFrame, path: files.Location, *, partition_by: Sequence[str] = ()
) -> None:
    """Append rows to a table. Concurrent appends to the same table are not supported."""
    # Hadoop commits all completed task output under the write's attempt ID, which defaults to 0.
    # A random ID prevents this write from committing files left behind by a killed job.
    attempt_options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}
    df.write.options(**attempt_options).partitionBy(*partition_by).parquet(
        str(path), mode="append"
    )


def append_new_keys(
    df: DataFrame,
    path: files.Location,
    keys: Sequence[str],
    partition_col: str,
    *,
    gather: bool = False,
) -> DataFrame:
    """Append one row for each key not already in the table, and return the full table.

    `partition_col` is a year or day column that must be the same for all rows of a key. Existing
    keys are read only from the partitions present in `df`, and only partitions with new rows get
    new files. The table itself tracks what has been loaded, so loads are idempotent.

    `gather` adds a shuffle to write fewer files per partition, which suits small loads that touch
    many partitions.
    """
    spark = df.sparkSession
    partition_value = coalesce(col(partition_col).cast("string"), lit("none"))
    incoming_partitions = [
        row[0] for row in df.select(partition_value).distinct().collect()
    ]
    existing_df = read_table(spark, path, df.schema).filter(
        partition_value.isin(incoming_partitions)
    )
    deduplicated_df = top_n_by_group(df, keys, keys, 1, "copy_no")
    new_df = deduplicated_df.join(existing_df, list(keys), "left_anti").select(
        *df.columns
    )
    output_df = new_df.hint("rebalance", partition_col) if gather else new_df
    append_rows(output_df, path, partition_by=[partition_col])
    return read_table(spark, path, df.schema)


def read_table(
    spark: SparkSession, path: files.Location, schema: StructType
) -> DataFrame:
    """Read a table in `schema` column order, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(str(path)).select(*schema.fieldNames())


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can prune joins against it."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).filter(lit(False))
