"""Helpers for measuring a job's data movement by inspecting its query plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, SparkSession


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_exchanges(plan: str, column: str, exchange_type: str = "Exchange") -> int:
    """Count the plan's exchanges of the given type (shuffles by default) whose input includes the column."""
    return len(re.findall(rf"\) {exchange_type}\nInput .*\b{column}#", plan))


@contextmanager
def stored_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the query plan of every DataFrame written or checkpointed within the context."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(method):
        def wrapper(df):
            plans.append(get_query_plan(df))
            return method(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        )
        patch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
        yield plans
