"""Test the classifier on held-out labels, and its blockwise k-NN search against a full sort."""

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import queries
from blotter.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    compute_term_vectors,
)
from blotter.llm.texts import TextBatch
from tests.llm.corpora import collect_sorted_by_id, documents, make_overlapping_texts

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels(spark, sample):
    scores_df = queries.quality_scores(spark, sample)
    labels_df = queries.read_table(spark, sample, "labels")
    held_out = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            > 0.9
        )


def test_score_is_weighted_average_of_nearest_neighbour_labels(spark):
    texts = make_overlapping_texts(seed=6)
    docs_df = documents(spark, texts)
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 3 % 2) for doc_id in range(500)], LABEL_SCHEMA
    )
    model = fit_quality_model(docs_df, labels_df, max_examples=90, n_dimensions=12)
    assert model.examples.shape == (90, 12)

    for row in collect_sorted_by_id(score_quality(docs_df, model, n_neighbours=3)):
        (term_vector,) = compute_term_vectors(TextBatch(pa.array([row.text or ""])))
        embedding = (term_vector - model.centre) @ model.projection
        similarities = (model.examples * embedding).sum(axis=1) / np.linalg.norm(
            embedding
        )
        nearest = np.argsort(-similarities, kind="stable")[:3]
        expected = np.average(
            model.labels[nearest], weights=similarities[nearest].clip(0)
        )
        assert row.score == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(0, None), (None, 1), (7, 1)], 0.5),
        ([(0, 1), (0, 0), (0, 0), (0, 0)], 0.25),
    ],
)
def test_handles_missing_and_conflicting_labels(spark, labels, score):
    docs_df = documents(spark, ["some words", None, ""])
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [row.score for row in score_quality(docs_df, model).collect()] == [score] * 3
