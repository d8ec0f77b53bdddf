"""Fixtures that make a small corpus exercise the same code paths as a large one."""

import pytest

from blotter.llm import repeats, texts

BATCH_ROWS_CONF_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def small_parts(spark, monkeypatch):
    """Lower the size limits to force many batches, chunks, packets and fragments."""
    monkeypatch.setattr(texts, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(texts, "_SLICES_AT_ONCE", 100)
    monkeypatch.setattr(repeats, "FRAGMENT_RECORDS", 200)
    spark.conf.set(BATCH_ROWS_CONF_KEY, 40)
    yield
    spark.conf.unset(BATCH_ROWS_CONF_KEY)
