"""Parquet tables that a stream writes one micro-batch at a time.

Each batch writes its own partition, derived only from its input and from earlier batches. Writes
are therefore idempotent: replaying a batch overwrites the same partition with the same rows.

Snapshot tables only ever read their last two snapshots, so older ones can be deleted at any time.
Log tables must retain every partition.
"""

import math
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    lit,
    pmod,
    rank,
    xxhash64,
)
from pyspark.sql.types import StructType

from blotter.functions.literals import array_literal
from blotter.operators.rows import union_by_name
from blotter.sources import files
from blotter.sources.parquet import empty_table, read_table, write_table
from blotter.workspace import materialize_measured

# Target bucket size: a key lookup reads about this many rows from each run of a `KeyedStateStore`.
BUCKET_ROWS = 250_000


class BatchTable:
    """A table with one `batch=N` partition per batch, holding a full snapshot or a log entry."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._ddl = schema
        self._schema = StructType.fromDDL(schema)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch's rows and return them read back from storage."""
        write_table(rows.select(*self._schema.fieldNames()), self._folder(batch_id))
        return self.snapshot(batch_id)

    def snapshot(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch's rows, defaulting to the last committed batch."""
        batch_id = self._last_complete() if batch_id is None else batch_id
        return read_table(self._spark, self._folder(batch_id), self._schema)

    def before(self, batch_id: int) -> DataFrame:
        """Read the previous batch's snapshot, which must exist unless this is the first batch."""
        previous_dir = self._folder(batch_id - 1)
        if batch_id > 0 and not files.exists(self._spark, f"{previous_dir}/_SUCCESS"):
            raise FileNotFoundError(f"The results so far are missing: {previous_dir}")
        return self.snapshot(batch_id - 1)

    def accumulate(
        self, deltas: DataFrame, keys: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Write the previous snapshot plus `deltas`, summing every non-key column by key."""
        sums = [F.sum(name).alias(name) for name in deltas.columns if name not in keys]
        combined = self.before(batch_id).unionByName(deltas)
        return self.write(combined.groupBy(*keys).agg(*sums), batch_id)

    def log(self, max_batch_id: int | None = None) -> DataFrame:
        """Read batches through `max_batch_id` (default: last committed), with a `batch` column."""
        max_batch_id = self._last_complete() if max_batch_id is None else max_batch_id
        schema = StructType.fromDDL(f"{self._ddl}, batch bigint")
        return read_table(self._spark, self._path, schema).filter(
            col("batch") <= max_batch_id
        )

    def current(self, keys: Sequence[str]) -> DataFrame:
        """Return each key's rows from the latest batch that contains that key."""
        batch_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("batch")))
        return (
            self.log()
            .withColumn("age", batch_rank)
            .filter(col("age") == 1)
            .drop("age", "batch")
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch={batch_id}"

    def _last_complete(self) -> int:
        markers = files.glob_paths(self._spark, f"{self._path}/batch=*/_SUCCESS")
        return max(
            (int(re.search(r"(\d+)/_SUCCESS$", path)[1]) for path in markers),
            default=-1,
        )


class _BucketedRun(NamedTuple):
    batch_id: int
    n_rows: int
    n_buckets: int


class KeyedStateStore:
    """LSM-style streaming state for keys whose rows may not fit in a single Spark state row.

    Each batch writes its rows as a run, hash-bucketed by key. Recent runs that are not much larger
    are merged into it and reduced with `compact`, which keeps the number of runs logarithmic.
    Lookups read only the buckets of the batch's keys. `path/runs` is the manifest of active runs;
    directories under `path/rows` that its last two snapshots do not reference can be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact: Callable[[DataFrame], DataFrame],
    ):
        self._path = path
        self._keys = list(keys)
        self._compact = compact
        self._runs = BatchTable(spark, f"{path}/runs", "runs array<array<bigint>>")

    def add(self, rows: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Store a batch and return its compacted rows and the prior rows for the same keys."""
        runs = [
            _BucketedRun(*run)
            for row in self._runs.before(batch_id).collect()
            for run in row.runs
        ]
        max_buckets = max((run.n_buckets for run in runs), default=1)
        new_df, metrics = materialize_measured(
            self._compact(rows),
            n_rows=count("*"),
            buckets=collect_set(self._bucket(max_buckets)),
        )
        run_dfs = [self._read(run, new_df, metrics["buckets"]) for run in runs]
        prior_df = union_by_name(
            [empty_table(new_df.sparkSession, new_df.schema), *run_dfs]
        )

        to_merge, n_rows = [new_df], metrics["n_rows"]
        while runs and runs[-1].n_rows <= 2 * n_rows:
            n_rows += runs[-1].n_rows
            to_merge.append(self._read(runs.pop(), new_df))
        self._write(self._compact(union_by_name(to_merge)), runs, batch_id, n_rows)
        return new_df, prior_df.join(
            new_df.select(self._keys).distinct(), self._keys, "left_semi"
        )

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self._keys), lit(n_buckets))

    def _read(
        self,
        run: _BucketedRun,
        template_df: DataFrame,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read a run. Bucket counts are powers of two, so finer buckets map to its own by modulo."""
        schema = StructType(list(template_df.schema)).add("bucket", "long")
        rows = read_table(
            template_df.sparkSession, f"{self._path}/rows/run-{run.batch_id}", schema
        )
        if buckets is not None:
            rows = rows.filter(
                col("bucket").isin({bucket % run.n_buckets for bucket in buckets})
            )
        return rows.drop("bucket")

    def _write(
        self,
        rows: DataFrame,
        older_runs: list[_BucketedRun],
        batch_id: int,
        n_rows: int,
    ) -> None:
        n_buckets = 2 ** math.ceil(math.log2(max(n_rows / BUCKET_ROWS, 1)))
        bucketed = rows.withColumn("bucket", self._bucket(n_buckets)).hint(
            "rebalance", "bucket"
        )
        write_table(
            bucketed, f"{self._path}/rows/run-{batch_id}", partition_by=["bucket"]
        )
        manifest = array_literal(
            [*older_runs, _BucketedRun(batch_id, n_rows, n_buckets)], "array<bigint>"
        )
        self._runs.write(
            rows.sparkSession.range(0, 1, 1, 1).select(manifest.alias("runs")), batch_id
        )
