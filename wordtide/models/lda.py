"""Online variational LDA with topic inference vectorized across documents.

The updates, convergence criterion and random sampling match ``pyspark.ml.clustering.LDA`` with
``subsamplingRate=1`` and ``learningOffset=1``, so the same seed produces the same model. Spark's version
is slower because it infers one document at a time and repeats the work each time a document is sampled.
"""

import sys
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, unwrap_udt

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gamma shape for random initialization; concentrates the initial values around 1.
START_SHAPE = 100.0
# A fitted Spark model always uses this seed for inference, regardless of its training seed.
INFERENCE_SEED = 1421925485
# Controls how quickly the learning rate decays over passes.
LEARNING_DECAY = 0.51
# A document has converged when the mean absolute change in its topic weights is at most this value.
TOLERANCE = 1e-3
# Prevents division by zero for buckets with zero likelihood under every topic.
TINY = 1e-100
# Approximate number of array elements per block of documents, sized to fit in a core's cache.
BLOCK_CELLS = 1 << 17
# Once a block's unconverged fraction drops to this value, those documents are regrouped into new blocks.
REGROUP_BELOW = 0.75
# SIMD instructions are fastest on rows aligned and padded to a multiple of this many elements.
ROW_UNIT = 16
# Digamma and trigamma sum these leading terms directly and approximate the rest with a series.
FIRST_TERMS = np.arange(10.0)


class Bags(NamedTuple):
    """Sparse bag-of-words batch: flattened bucket indices and values, with per-document offsets and lengths."""

    buckets: np.ndarray
    amounts: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> "Bags":
        buckets, values = (
            vectors.field(name).flatten().to_numpy() for name in ("indices", "values")
        )
        lengths = vectors.field("indices").value_lengths().to_numpy()
        return cls(
            buckets.astype(np.intp), values, np.cumsum(lengths) - lengths, lengths
        )

    def padded(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return equal-length rows of buckets and zero-padded values for the documents indexed by ``texts``."""
        lengths = self.lengths[texts, None]
        positions = np.arange(-(-lengths.max() // ROW_UNIT) * ROW_UNIT)
        flat_indices = self.firsts[texts, None] + np.minimum(positions, lengths - 1)
        return self.buckets[flat_indices], self.amounts[flat_indices] * (
            positions < lengths
        )


class LdaModel(NamedTuple):
    """LDA parameters: the topic-by-bucket weight matrix ``cells`` and the document-topic ``prior``."""

    cells: np.ndarray
    prior: np.ndarray

    def transform(self, texts: DataFrame) -> DataFrame:
        """Replace each document's ``features`` with its topic distribution, ``shares``."""
        likelihoods = self.likelihoods()
        prior = self.prior
        initial_weights = _sample_initial_weights(
            texts.sparkSession, INFERENCE_SEED, len(prior)
        )

        def infer_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weights = infer_topic_weights(
                    Bags.of(batch["features"]), likelihoods, prior, initial_weights
                )
                topic_probs = pa.array(
                    list(weights / weights.sum(axis=1, keepdims=True)),
                    pa.list_(pa.float64()),
                )
                yield batch.drop_columns("features").append_column(
                    "shares", topic_probs
                )

        schema = (
            texts.drop("features")
            .withColumn("shares", lit(None).cast("array<double>"))
            .schema
        )
        return texts.withColumn("features", unwrap_udt("features")).mapInArrow(
            infer_partition, schema
        )

    def likelihoods(self) -> np.ndarray:
        """Return the likelihood of each bucket (row) under each topic (column)."""
        return np.stack(
            [np.exp(_dirichlet_expectation(topic)) for topic in self.cells], axis=1
        )


def fit_lda(
    texts: DataFrame,
    themes: int,
    buckets: int,
    passes: int,
    cell_prior: float,
    seed: int,
) -> LdaModel:
    """Fit an LDA model on the ``features`` column, which must contain non-empty sparse vectors.

    Each pass takes a roughly full-size sample of ``texts`` with replacement, so caching is recommended.
    """
    spark = texts.sparkSession
    rng = getattr(spark._jvm, "java.util.Random")(seed)
    seeds = deque(rng.nextLong() for _ in range(1 + 2 * passes))
    topic_matrix = _sample_initial_weights(
        spark, seeds.popleft(), themes * buckets
    ).reshape(themes, buckets)
    model = LdaModel(topic_matrix, np.full(themes, 1 / themes))
    learning_rates = iter(np.arange(2.0, 2 + passes) ** -LEARNING_DECAY)

    columns = monotonically_increasing_id().alias("text"), unwrap_udt("features").alias(
        "features"
    )
    indexed_df = texts.select(*columns)
    partition_ids = range(indexed_df.rdd.getNumPartitions())
    for _ in range(passes):
        sample_df = indexed_df.sample(
            withReplacement=True, fraction=1.0, seed=seeds.popleft()
        )
        initial_weights = [
            _sample_initial_weights(spark, seeds[0] + i, themes) for i in partition_ids
        ]
        stats = _compute_sufficient_stats(
            sample_df, model.likelihoods(), model.prior, initial_weights
        )
        # A tiny corpus can yield an empty sample. That pass consumes neither a learning rate nor its second seed.
        if stats.num_rows:
            seeds.popleft()
            rate = next(learning_rates)
            topic_matrix = (1 - rate) * model.cells + rate * (
                np.stack(stats["cells"].to_numpy()) + cell_prior
            )
            model = LdaModel(
                topic_matrix,
                _update_prior(model.prior, stats["log_share"].to_numpy(), rate),
            )
    return model


def infer_topic_weights(
    bags: Bags, likelihoods: np.ndarray, prior: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Infer per-document topic weights. Documents are batched by length but converge independently."""
    weights = np.tile(start, (len(bags.lengths), 1))
    pending = np.argsort(-bags.lengths, kind="stable")
    while len(pending):
        unconverged = []
        while len(pending):
            block_size = 1 + BLOCK_CELLS // (
                len(prior) * (bags.lengths[pending[0]] + ROW_UNIT)
            )
            block = pending[:block_size]
            pending = pending[block_size:]
            buckets, counts = bags.padded(block)
            block_likelihoods = _copy_aligned(likelihoods.take(buckets, axis=0).mT)
            weights[block], is_active = _run_variational_updates(
                weights[block], block_likelihoods, counts, prior
            )
            unconverged.append(block[is_active])
        pending = np.concatenate(unconverged)
    return weights


def _copy_aligned(array: np.ndarray) -> np.ndarray:
    """Return a copy whose memory address is aligned to a multiple of ``ROW_UNIT`` elements."""
    buffer = np.empty(array.size + ROW_UNIT)
    offset = -(buffer.ctypes.data // buffer.itemsize) % ROW_UNIT
    aligned = buffer[offset : offset + array.size].reshape(array.shape)
    aligned[:] = array
    return aligned


def _run_variational_updates(
    topic_weights: np.ndarray,
    likelihoods: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until enough of a block converges; return its topic weights and a mask of unconverged documents."""
    digamma_totals = _digamma(counts.sum(axis=1, keepdims=True) + prior.sum())
    counts = counts[:, None]
    averaging_vector = np.full(len(prior), 1 / len(prior))
    is_active = np.ones(len(topic_weights), bool)
    while np.count_nonzero(is_active) > REGROUP_BELOW * len(topic_weights):
        topic_probs = np.exp(_digamma(topic_weights) - digamma_totals)
        normalizer = topic_probs[:, None] @ likelihoods
        normalizer += TINY
        new_weights = (
            topic_probs
            * np.vecdot(likelihoods, np.divide(counts, normalizer, out=normalizer))
            + prior
        )
        mean_change = np.abs(new_weights - topic_weights).dot(averaging_vector)
        np.copyto(topic_weights, new_weights, where=is_active[:, None])
        is_active &= mean_change > TOLERANCE
    return topic_weights, is_active


def _compute_sufficient_stats(
    sample_df: DataFrame,
    likelihoods: np.ndarray,
    prior: np.ndarray,
    initial_weights: list,
) -> pa.Table:
    """Return one row per topic with its expected counts (``cells``) and mean log proportion (``log_share``)."""
    num_buckets, num_topics = likelihoods.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_topics, num_buckets))
        log_sums = np.zeros(num_topics)
        num_docs = 0
        for batch in batches:
            _, unique_idx, sample_counts = np.unique(
                batch["text"].to_numpy(), return_index=True, return_counts=True
            )
            bags = Bags.of(batch["features"].take(unique_idx))
            weights = infer_topic_weights(
                bags,
                likelihoods,
                prior,
                initial_weights[TaskContext.get().partitionId()],
            )
            log_topic_probs = _dirichlet_expectation(weights)
            counts += _compute_expected_counts(
                bags, sample_counts, np.exp(log_topic_probs), likelihoods
            )
            log_sums += sample_counts @ log_topic_probs
            num_docs += batch.num_rows
        if num_docs:
            sums = {
                "theme": range(num_topics),
                "cells": list(counts),
                "logs": log_sums,
                "texts": [num_docs] * num_topics,
            }
            yield pa.record_batch(sums)

    sums_df = sample_df.mapInArrow(
        aggregate_partition, "theme long, cells array<double>, logs double, texts long"
    )
    total_counts = vector_to_array(Summarizer.sum(array_to_vector(col("cells")))).alias(
        "cells"
    )
    stats_df = sums_df.groupBy("theme").agg(
        total_counts, (F.sum("logs") / F.sum("texts")).alias("log_share")
    )
    return stats_df.toArrow().sort_by("theme")


def _compute_expected_counts(
    bags: Bags,
    sample_counts: np.ndarray,
    topic_probs: np.ndarray,
    likelihoods: np.ndarray,
) -> np.ndarray:
    """Split each sampled term count across topics by posterior probability, then sum by bucket."""
    num_buckets = len(likelihoods)
    topics = zip(topic_probs.T, likelihoods.T)
    normalizer = sum(
        probs.repeat(bags.lengths) * likelihood.take(bags.buckets)
        for probs, likelihood in topics
    )
    ratios = sample_counts.repeat(bags.lengths) * bags.amounts / (normalizer + TINY)
    sums = [
        np.bincount(bags.buckets, probs.repeat(bags.lengths) * ratios, num_buckets)
        for probs in topic_probs.T
    ]
    return np.stack(sums) * likelihoods.T


def _update_prior(
    prior: np.ndarray, log_topic_probs: np.ndarray, rate: float
) -> np.ndarray:
    """Apply a damped Newton step to the document-topic prior, unless any value would become non-positive."""
    gradient = log_topic_probs - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    new_prior = prior - rate * (gradient - correction) / hessian_diag
    return new_prior if (new_prior > 0).all() else prior


def _sample_initial_weights(spark: SparkSession, seed: int, count: int) -> np.ndarray:
    """Sample gamma-distributed values using the same random generator as Spark's own models."""
    seed_ints = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    seed_ints[0], seed_ints[1] = np.array([seed % 2**64], ">u8").view(">i4").tolist()
    rng = getattr(spark._jvm, "org.apache.commons.math3.random.MersenneTwister")(
        seed_ints
    )
    gamma = getattr(
        spark._jvm, "org.apache.commons.math3.distribution.GammaDistribution"
    )
    buffer = getattr(spark._jvm, "java.nio.ByteBuffer").allocate(8 * count)
    buffer.asDoubleBuffer().put(gamma(rng, START_SHAPE, 1 / START_SHAPE).sample(count))
    return np.frombuffer(buffer.array(), ">f8").astype(float)


def _dirichlet_expectation(weights: np.ndarray) -> np.ndarray:
    """Compute E[log(theta)] for theta ~ Dirichlet(row), for each row of ``weights``."""
    return _digamma(weights) - _digamma(weights.sum(axis=-1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma with Spark's bias (up to 3e-9 too low), which can decide a near-tie between two topics."""
    shifted = x + (len(FIRST_TERMS) - 0.5)
    inv_sq = 1 / (shifted * shifted)
    series = 1 / 24 + inv_sq * (
        -37 / 5760 + inv_sq * (10313 / 2903040 - inv_sq * (5509121 / 1393459200))
    )
    terms = np.add.outer(FIRST_TERMS, x)
    exact = np.log(shifted + series / shifted) - np.add.reduce(
        np.reciprocal(terms, out=terms)
    )
    return exact - (1 / 60) / np.square(np.square(np.maximum(x, x - np.floor(x) + 49)))


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + (len(FIRST_TERMS) - 0.5)
    series = np.polyval([127 / 3840, -31 / 1344, 7 / 240, -1 / 12, 1], shifted**-2)
    return series / shifted + np.add.reduce(np.add.outer(FIRST_TERMS, x) ** -2)
