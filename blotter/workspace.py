"""Materialize intermediate tables in the cluster's shared directory.

A result that is read more than once, or reused across iterations, is written as Parquet under
`spark.checkpoint.dir`. This truncates its lineage, tolerates executor loss and gives the optimizer
accurate size statistics.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from blotter.sources import files

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_MATERIALIZE_CONF = {
    # The materialized table supersedes its shuffle files, so Spark can delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Directories written by `materialize`. These are the only paths that are ever deleted.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_active_scopes: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "open_lists", default=()
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, falling back to one in the SQL warehouse."""
    checkpoint_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse_dir.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share."
        )
    return f"{warehouse_dir}/blotter-workspace"


def new_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, out: files.Location | None, name: str
) -> str:
    """Return a job's output directory: `out/name`, or a new temporary one if `out` is None.

    A job never overwrites `out` itself, so jobs can share it without affecting its other files.
    """
    return (
        new_temp_dir(spark, name) if out is None else f"{str(out).rstrip('/')}/{name}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary table and read it back. It is deleted on `release` or exit."""
    spark = rows.sparkSession
    path = new_temp_dir(spark, "intermediate")
    with _override_conf(spark, _MATERIALIZE_CONF):
        rows.write.parquet(path, mode="errorifexists")
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized] = path
    for scope in _active_scopes.get():
        scope.append(materialized)
    return materialized


def materialize_measured(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = [measure.alias(name) for name, measure in measures.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return the row count."""
    materialized, metrics = materialize_measured(rows, n=count("*"))
    return materialized, metrics["n"]


def release(*tables: DataFrame) -> None:
    """Delete materialized tables that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            filesystem, hadoop_path = files.resolve_hadoop_path(
                table.sparkSession, path
            )
            filesystem.cancelDeleteOnExit(hadoop_path)
            filesystem.delete(hadoop_path, True)


@contextmanager
def scratch_tables() -> Iterator[list[DataFrame]]:
    """Track the tables this thread materializes within the block so they can be released later."""
    tables: list[DataFrame] = []
    token = _active_scopes.set((*_active_scopes.get(), tables))
    try:
        yield tables
    finally:
        _active_scopes.reset(token)


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
