"""Test the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, lpad

from blotter.llm.texts import BATCH_BYTES_SETTING, limit_arrow_batch_size


def test_limits_batch_size_for_long_texts(spark):
    @arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    session = spark.newSession()
    limit_arrow_batch_size(session, 100_000)
    sizes_df = session.range(500, numPartitions=1).select(
        batch_bytes(lpad("id", 10_000, "x"))
    )
    assert max(size for (size,) in sizes_df.collect()) < 120_000


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"
