"""A weighted k-nearest-neighbours (k-NN) text quality classifier.

Texts are encoded as TF-IDF vectors using feature hashing. A truncated SVD of the labelled vectors
defines a latent semantic space. The labelled vectors are broadcast, and documents are compared with
all of them in batches by exact cosine similarity, so scoring needs no shuffle.

Half of the features are words. The other half are structural: word shape, whether a word repeats
the previous one, and text length. These generalize to languages without labelled data.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from wordtide.llm.tasks import map_texts
from wordtide.llm.training import sample_labelled_texts
from wordtide.llm.words import Words, mix64

MAX_EXAMPLES = 8192
DIMENSIONS = 64
NEIGHBOURS = 15
THRESHOLD = 0.7

BUCKETS_PER_KIND = 1024
NUM_FEATURES = 2 * BUCKETS_PER_KIND
BLOCK_ROWS = 256
# Neighbours are weighted by cosine similarity raised to this power, so the closest ones dominate.
VOTE_POWER = 16

# Word shapes use one class each for lowercase, uppercase and digits, and one per punctuation mark.
_CHAR_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """A fitted projection and its labelled embeddings. The training parameters bound the model size."""

    idf: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, text: Column) -> Column:
        """Return the weighted fraction of nearest neighbours with label 1, from 0 to 1.

        All examples tied for k-th nearest are included. A text with no words scores 0. A text with no
        similar examples gets the mean training label, or 1 if the training set is empty.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text, lambda texts: broadcast_model.value.score_texts(texts), "double"
        )

    def score_texts(self, texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for start in range(0, len(texts), BLOCK_ROWS):
            counts = term_counts(texts[start : start + BLOCK_ROWS])
            scores[start : start + BLOCK_ROWS] = counts.any(axis=1) * self._vote(
                self.embed(counts)
            )
        return pa.array(scores)

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Project term counts to unit vectors in the latent space."""
        return _l2_normalize(_apply_tfidf(counts, self.idf) @ self.projection)

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.ones(len(vectors))
        similarities = vectors @ self.examples.T
        kth_index = max(len(self.labels) - self.neighbours, 0)
        kth_similarity = np.partition(similarities, kth_index, axis=1)[
            :, kth_index, None
        ]
        rows, neighbour_indices = np.nonzero(
            similarities >= np.maximum(kth_similarity, np.finfo(np.float32).eps)
        )
        weights = similarities[rows, neighbour_indices].astype(np.float64) ** VOTE_POWER
        total_weight = np.bincount(rows, weights, len(vectors))
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbour_indices], len(vectors)
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.full(len(vectors), self.labels.mean()),
            where=total_weight > 0,
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
) -> QualityModel:
    """Fit the model on a sample of at most ``max_examples`` labelled documents.

    Terms are counted on the executors, so at most ``NUM_FEATURES`` counts per example are collected.
    """
    sample = sample_labelled_texts(documents, labels, label, max_examples)
    packed_counts = map_texts(col("text"), _pack_term_counts, "binary").alias("counts")
    sample_table = (
        sample.select(xxhash64("text").alias("order"), "label", packed_counts)
        .toArrow()
        .sort_by("order")
    )
    features = np.zeros((len(sample_table), NUM_FEATURES), np.float32)
    for row, packed_row in zip(features, sample_table["counts"]):
        buckets, counts = np.frombuffer(packed_row.as_py(), np.int32).reshape(2, -1)
        row[buckets] = counts

    idf = (
        1 + np.log((1 + len(features)) / (1 + np.count_nonzero(features, axis=0)))
    ).astype(np.float32)
    for start in range(0, len(features), BLOCK_ROWS):
        features[start : start + BLOCK_ROWS] = _apply_tfidf(
            features[start : start + BLOCK_ROWS], idf
        )
    projection = _randomized_svd(features, dimensions)
    return QualityModel(
        idf,
        projection,
        _l2_normalize(features @ projection),
        sample_table["label"].to_numpy(),
        neighbours,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return the ``doc_id`` and quality ``score`` of each row."""
    return documents.select("doc_id", model.score(col("text")).alias("score"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return documents.filter(model.score(col("text")) >= threshold)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return one row of hashed feature counts per text: word buckets, then structural buckets."""
    words = Words.of(texts)
    word_hashes = words.hashes(words.starts, words.ends)
    is_repeat = np.zeros(len(word_hashes), np.uint64)
    is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )
    shapes = is_repeat << 8 | np.log2(words.ends - words.starts).astype(np.uint64)
    for offsets in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = shapes << 8 | _CHAR_CLASSES[words.data[offsets]]
    word_counts = words.per_text()
    nonempty_rows = np.flatnonzero(word_counts)

    def to_flat_indices(rows: np.ndarray, hashes: np.ndarray, kind: int) -> np.ndarray:
        return (
            rows * NUM_FEATURES
            + kind * BUCKETS_PER_KIND
            + (hashes % BUCKETS_PER_KIND).astype(np.int64)
        )

    flat_indices = (
        to_flat_indices(words.rows, word_hashes, 0),
        to_flat_indices(words.rows, mix64(shapes), 1),
        to_flat_indices(
            nonempty_rows,
            mix64(np.log2(word_counts[nonempty_rows]).astype(np.uint64)),
            1,
        ),
    )
    return np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * NUM_FEATURES
    ).reshape(len(texts), NUM_FEATURES)


def _pack_term_counts(texts: pa.Array) -> pa.Array:
    """Serialize each text's non-empty bucket indices, followed by their counts, as 32-bit integers."""
    batches = (
        term_counts(texts[start : start + BLOCK_ROWS])
        for start in range(0, len(texts), BLOCK_ROWS)
    )
    sparse_rows = (
        np.array([np.flatnonzero(row), row[row > 0]], np.int32)
        for batch in batches
        for row in batch
    )
    return pa.array([sparse_row.tobytes() for sparse_row in sparse_rows], pa.binary())


def _apply_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply TF-IDF, normalizing word and structural features separately to weight them equally.

    Square-root term frequencies make the normalized result invariant to text length.
    """
    weights = np.sqrt(counts, dtype=np.float32) * idf
    return _l2_normalize(weights.reshape(-1, BUCKETS_PER_KIND)).reshape(
        -1, NUM_FEATURES
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )


def _randomized_svd(matrix: np.ndarray, num_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomized SVD (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], num_components + 16), np.float32
    )
    for _ in range(3):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    reduced = matrix @ basis
    eigenvalues, eigenvectors = np.linalg.eigh(reduced.T @ reduced)
    return (
        basis
        @ (eigenvectors * (eigenvalues > 1e-6 * eigenvalues[-1]))[:, -num_components:]
    )
