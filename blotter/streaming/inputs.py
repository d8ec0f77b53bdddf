"""Read the input tables as streams and process them in micro-batches."""

import json
import math
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    posexplode,
    struct,
    to_json,
)
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from blotter.schema import SCHEMAS
from blotter.sources import csv, files
from blotter.sources.parquet import OVERWRITE_OPTIONS
from blotter.sources.tables import Source, load
from blotter.workspace import release, scratch_tables

# Maximum total file size per micro-batch. A batch always includes at least one file.
MAX_BATCH_BYTES = 256 * 2**30


def read_file_stream(
    spark: SparkSession,
    folder: files.Location,
    table: str,
    *,
    file_format: str = "parquet",
    batch_bytes: int = MAX_BATCH_BYTES,
    schema: StructType | None = None,
) -> DataFrame:
    """Stream Parquet files, or CSV files with headers, from `folder` using the table's schema."""
    # Always enable multiLine, since any future CSV file may contain quoted line breaks.
    options = {**csv.CSV_OPTIONS, "multiLine": True} if file_format == "csv" else {}
    reader = spark.readStream.schema(schema or SCHEMAS[table])
    return reader.load(
        str(folder), file_format, maxBytesPerTrigger=batch_bytes, **options
    )


def open_stream(
    spark: SparkSession, source: Source, table: str, folder: str, n_batches: int
) -> DataFrame:
    """Open a table as a file stream with bounded batches, or return it as is if already streaming.

    Produces at least `n_batches` batches if there are that many files. A directory or glob is
    always monitored in place. A single file or a DataFrame is copied once to `folder/inbox/TABLE`,
    and any further files must be delivered there.
    """
    df = load(spark, source, table)
    if df.isStreaming:
        return df

    is_mapping = isinstance(source, Mapping)
    table_source = source[table] if is_mapping else f"{source}/{table}.parquet"
    inbox_dir = f"{folder}/inbox/{table}"
    file_format = "parquet"
    is_copied = files.exists(spark, f"{inbox_dir}/_SUCCESS")
    if isinstance(table_source, DataFrame) or files.is_file(spark, table_source):
        if not is_copied:
            rows_per_file = math.ceil(df.count() / n_batches)
            writer = df.write.options(
                maxRecordsPerFile=rows_per_file, **OVERWRITE_OPTIONS
            )
            writer.parquet(inbox_dir, mode="overwrite")
        table_source = inbox_dir
    elif is_copied:
        raise ValueError(
            f"This stream began on a copy; deliver further files to {inbox_dir}."
        )
    elif is_mapping and not files.is_parquet(spark, table_source):
        file_format = "csv"
    batch_bytes = min(
        math.ceil(files.n_bytes(spark, table_source) / n_batches) or 1, MAX_BATCH_BYTES
    )
    return read_file_stream(
        spark,
        table_source,
        table,
        file_format=file_format,
        batch_bytes=batch_bytes,
        schema=df.schema,
    )


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream on `keys`, no matter how late a duplicate arrives.

    Spark's streaming deduplication shuffles every duplicate of a key to one task. Deduplicating
    map-side first prevents a hot key from stalling the batch.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~batch.select(keys).to_pandas().duplicated()))

    return stream.mapInArrow(deduplicate_locally, stream.schema).dropDuplicates(keys)


def max_row_changelog(stream: DataFrame, key: str) -> DataFrame:
    """Emit each new maximum row per key with `sign` 1, and retract the previous one with -1.

    Rows are compared by their non-key columns in order, nulls first. These must be integer, string
    or boolean columns, and are serialized as JSON to preserve nulls and 64-bit integers exactly.
    Spark's state store holds one row per key. Rows are reduced map-side first, as in
    `deduplicate_stream`.
    """
    value_schema = stream.drop(key).schema

    def sort_key(row_json: str) -> list[tuple]:
        return [(value is not None, value) for value in json.loads(row_json).values()]

    def keep_local_max(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(
                [(name, "descending") for name in value_schema.names]
            )
            key_indices = sorted_batch[key].dictionary_encode("encode").indices
            yield sorted_batch.filter(pa.array(~key_indices.to_pandas().duplicated()))

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        previous = list(state.getOption or ())
        max_row = max(
            [*previous, *(max(pdf["row"], key=sort_key) for pdf in pdfs)], key=sort_key
        )
        if max_row not in previous:
            state.update((max_row,))
            yield pd.DataFrame({"rows": [[max_row, *previous]]})

    row_json = to_json(
        struct(*value_schema.names), {"ignoreNullFields": "false"}
    ).alias("row")
    grouped = (
        stream.mapInArrow(keep_local_max, stream.schema)
        .select(key, row_json)
        .groupBy(key)
    )
    updates = grouped.applyInPandasWithState(
        update_state, "rows array<string>", "row string", "append", "NoTimeout"
    )
    changelog = updates.select(posexplode("rows").alias("at", "row"))
    sign = (1 - 2 * col("at")).alias("sign")
    return changelog.select(inline(array(from_json("row", value_schema))), sign)


def run_batches(
    stream: DataFrame, folder: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Process all available data with `handler`, checkpointing after each micro-batch.

    An interrupted batch is replayed with the same batch ID, so `handler` must be idempotent.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables() as scratch:
            handler(batch_df, batch_id)
        release(*scratch)

    writer = stream.writeStream.option("checkpointLocation", f"{folder}/progress")
    query = writer.trigger(availableNow=True).foreachBatch(process_and_clean_up).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
