"""Quality classifier based on k-nearest neighbours (k-NN) in a latent semantic space.

Each text is represented as a term-frequency vector. The terms are hashed words, which capture
language and topic, and structural features: character classes, word lengths and repeat distances.
A truncated singular value decomposition of the labelled vectors defines the latent space
(Deerwester et al., "Indexing by latent semantic analysis", 1990). The labelled vectors are
broadcast and searched exhaustively in blocks, so the corpus is not shuffled.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from blotter.llm.texts import (
    Columns,
    TextBatch,
    WordBatch,
    changes,
    hash_ngrams,
    offsets_to_group_ids,
    make_text_udf,
)

_N_WORD_TERMS = 512
_N_SIZE_BUCKETS = 24
_EXAMPLES_PER_BLOCK = 4096
# Character classes for the structural features. All other ASCII characters count as symbols, and
# non-ASCII bytes count as lower-case letters.
_CHAR_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\v\f\r",
    b"\n",
    b".,;:'\"()-",
    b"!?",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_CHAR_CLASSES) if byte in members),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_N_TERMS = _N_WORD_TERMS + _N_CHAR_CLASSES**2 + 4 * _N_SIZE_BUCKETS


class QualityModel(NamedTuple):
    """Fitted k-NN model. `(terms - centre) @ projection` maps term vectors to the latent space."""

    centre: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 16_384,
    n_dimensions: int = 48,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the model on at most `max_examples` labelled documents, sampled by id hash.

    The limit also bounds the data collected to the driver (about 3 kB per example) and broadcast.
    Labels are 0 or 1. Null labels, null ids and labels without a matching document are ignored. If
    an id has several labels they are averaged; if it has several texts, one is chosen
    deterministically.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    doc_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("double").alias("label")
    )
    doc_labels = doc_labels.dropna().groupBy("id").agg(avg("label").alias("label"))
    sampled_labels = (
        doc_labels.join(texts, "id", "semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    term_vector = make_text_udf(_serialize_term_vectors, "terms binary")("text")[
        "terms"
    ]
    sample = (
        texts.join(broadcast(sampled_labels), "id")
        .select("id", "label", term_vector.alias("terms"))
        .groupBy("id", "label")
        .agg(F.min("terms").alias("terms"))
        .toArrow()
        .sort_by("id")
    )
    terms = (
        TextBatch(sample["terms"].combine_chunks())
        .data.view(np.float32)
        .reshape(-1, _N_TERMS)
    )
    centre = terms.sum(axis=0, dtype=np.float64) / max(len(terms), 1)
    centred = terms - centre.astype(np.float32)
    _, eigenvectors = np.linalg.eigh((centred.T @ centred).astype(np.float64))
    projection = eigenvectors[:, ::-1][:, :n_dimensions].copy()
    examples = _normalize_rows(centred @ projection.astype(np.float32))
    return QualityModel(centre, projection, examples, sample["label"].to_numpy())


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    n_neighbours: int = 25,
    text_col: str = "text",
) -> DataFrame:
    """Add `score`, the mean label of the nearest examples weighted by cosine similarity (0 to 1).

    The score depends only on the text, which is never truncated. Null text is treated as empty.
    Ties between neighbours go to the smaller id, so identical texts get identical scores. A text
    with no positive similarity to any example gets the mean label, and a model without examples
    returns 0.5. An existing `score` column is overwritten. Empty input returns an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    score_udf = make_text_udf(
        partial(_predict_knn_scores, broadcast_model, n_neighbours), "score double"
    )
    return docs.withColumn("score", score_udf(text_col)["score"])


def compute_term_vectors(texts: TextBatch) -> np.ndarray:
    """Return one row per text with the square roots of the term frequencies in each feature group."""
    words = WordBatch(texts, lower=True)
    hashes = words.hashes()
    text_ids = offsets_to_group_ids(words.bounds)

    classes = texts.translated(_BYTE_TO_CHAR_CLASS)
    next_classes = np.roll(classes, -1)
    next_classes[texts.bounds[1:][np.diff(texts.bounds) > 0] - 1] = _BYTE_TO_CHAR_CLASS[
        ord("\n")
    ]

    def sqrt_tf(row_ids: np.ndarray, terms: np.ndarray, n_bins: int) -> np.ndarray:
        flat_counts = np.bincount(
            row_ids * n_bins + np.minimum(terms, n_bins - 1), None, len(texts) * n_bins
        )
        counts = flat_counts.reshape(len(texts), n_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    feature_groups = [
        sqrt_tf(text_ids, (hashes % _N_WORD_TERMS).view(np.int64), _N_WORD_TERMS),
        sqrt_tf(
            offsets_to_group_ids(texts.bounds),
            classes * _N_CHAR_CLASSES + next_classes,
            _N_CHAR_CLASSES**2,
        ),
        sqrt_tf(text_ids, words.ends - words.starts, _N_SIZE_BUCKETS),
        *(
            sqrt_tf(
                text_ids,
                _bit_length(_ngram_repeat_distances(hashes, words, n)),
                _N_SIZE_BUCKETS,
            )
            for n in (1, 3)
        ),
        sqrt_tf(
            np.arange(len(texts)), _bit_length(np.diff(words.bounds)), _N_SIZE_BUCKETS
        )
        / 4,
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def _ngram_repeat_distances(hashes: np.ndarray, words: WordBatch, n: int) -> np.ndarray:
    """Return each n-gram's distance in words to its previous occurrence in the text, or 0 if none."""
    text_ids = offsets_to_group_ids(words.bounds)
    ngram_starts = np.flatnonzero(
        np.arange(len(words)) + n <= words.bounds[text_ids + 1]
    )
    # Pack the position into the low 32 bits so a single sort orders by n-gram, then by position.
    keys = np.sort(
        hash_ngrams(hashes, n)[ngram_starts] << 32 | ngram_starts.view(np.uint64)
    )
    positions = (keys & 0xFFFFFFFF).view(np.int64)
    is_repeat = ~changes(keys >> 32, text_ids[positions])
    distances = np.zeros(len(words), np.int64)
    distances[positions[is_repeat]] = (positions - np.roll(positions, 1))[is_repeat]
    return distances


def _bit_length(counts: np.ndarray) -> np.ndarray:
    """Return the number of binary digits in each count."""
    return np.frexp(counts)[1]


def _serialize_term_vectors(texts: TextBatch) -> Columns:
    return {
        "terms": pa.array(
            [row.tobytes() for row in compute_term_vectors(texts)], pa.binary()
        )
    }


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row and quantize to multiples of 2^-20 so that dot products are exact."""
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
    return np.rint(vectors.astype(np.float64) / norms * 2**20) / 2**20


def _predict_knn_scores(
    shared: Broadcast, n_neighbours: int, texts: TextBatch
) -> Columns:
    centre, projection, examples, labels = shared.value
    if not len(labels):
        return {"score": np.full(len(texts), 0.5)}
    vectors = _normalize_rows((compute_term_vectors(texts) - centre) @ projection)
    row_ids, neighbour_ids, cosines = _find_nearest_neighbours(
        vectors, examples, n_neighbours
    )
    weight_sums = np.bincount(row_ids, cosines, len(texts))
    label_sums = np.bincount(row_ids, cosines * labels[neighbour_ids], len(texts))
    return {
        "score": np.divide(
            label_sums,
            weight_sums,
            np.full(len(texts), labels.mean()),
            where=weight_sums > 0,
        )
    }


def _find_nearest_neighbours(
    vectors: np.ndarray, examples: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, example index and cosine of each vector's top `k` positive similarities.

    The k-th best cosine so far is used as a threshold, which prunes most candidates in later blocks.
    """
    thresholds = np.zeros(len(vectors))
    row_ids = np.empty(0, np.int64)
    neighbour_ids = np.empty(0, np.int64)
    cosines = np.empty(0)
    start, block_size = 0, 4 * k
    while start < len(examples):
        similarities = vectors @ examples[start : start + block_size].T
        candidates = np.flatnonzero(similarities > thresholds[:, None])
        row_ids = np.concatenate([row_ids, candidates // similarities.shape[1]])
        neighbour_ids = np.concatenate(
            [neighbour_ids, candidates % similarities.shape[1] + start]
        )
        cosines = np.concatenate([cosines, similarities.ravel()[candidates]])
        order = np.lexsort((-cosines, row_ids))
        ranks = np.arange(len(order)) - row_ids[order].searchsorted(row_ids[order])
        kth_best = order[ranks == k - 1]
        thresholds[row_ids[kth_best]] = cosines[kth_best]
        top_k = order[ranks < k]
        row_ids = row_ids[top_k]
        neighbour_ids = neighbour_ids[top_k]
        cosines = cosines[top_k]
        start = start + block_size
        block_size = min(4 * block_size, _EXAMPLES_PER_BLOCK)
    return row_ids, neighbour_ids, cosines
