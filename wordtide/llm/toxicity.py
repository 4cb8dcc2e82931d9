"""Toxicity detection with multiple-instance learning: train on document labels, score sentences.

A sentence's toxicity probability follows a logistic curve in the sum of its feature weights, starting
at zero when it has no features. A document is toxic if any sentence is, which gives the noisy-OR
``1 - prod(1 - p)``. The weights are fitted to document labels through that formula, so the same model
also identifies toxic sentences. During training, a *leak* term accounts for labels that no sentence
explains, so non-toxic text does not score as toxic just because it is long.

Features are lowercased words and their stems, so the model generalizes to unseen word forms.
Weights are non-negative, so no amount of non-toxic text can mask a toxic sentence.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    log,
    posexplode,
    split,
    xxhash64,
)

from wordtide.llm.tasks import (
    SLICE_BYTES,
    Batches,
    slice_by_bytes,
    map_batches,
    map_texts,
    sanitize_text,
)
from wordtide.llm.training import sample_labelled_texts
from wordtide.llm.words import WORD_BYTE_MASK, NON_WHITESPACE_MASK, Words, mix64
from wordtide.storage import materialize

MAX_EXAMPLES = 20_000
MAX_FEATURES = 4096
THRESHOLD = 0.5

# Stemming strips up to MAX_SUFFIX_BYTES from a word, provided at least MIN_STEM_BYTES remain.
MAX_SUFFIX_BYTES = 6
MIN_STEM_BYTES = 4
# A candidate feature's minimum document frequency in toxic texts, and minimum lift over other texts.
MIN_TOXIC_TEXTS = 2
MIN_LIFT = 3

TRAINING_STEPS = 300
LEARNING_RATE = 0.15
# L1 penalty on the log likelihood, divided by the strength of each feature's association with the
# label. This keeps the weights of spurious features at zero.
WEIGHT_PENALTY = 10
# Fraction of a toxic text's features dropped at each step, so that features which usually co-occur
# become predictive on their own.
DROPOUT = 0.5
# Sum of weights at which a sentence's toxicity probability is about 0.5.
MIDPOINT = 3.0
INITIAL_WEIGHT = 0.5
INITIAL_LEAK = 0.05

# A sentence ends at a line feed, or at one of these characters followed by whitespace.
SENTENCE_TERMINATORS = ".!?"
_SENTENCE_BREAK_PATTERN = rf"(?<=\n)|(?<=[{SENTENCE_TERMINATORS}])(?=\s)"
_FILTER_BITS = 20


@dataclass(frozen=True)
class Vocabulary:
    """The sorted hash keys of a model's features."""

    keys: np.ndarray

    @cached_property
    def _may_hold(self) -> np.ndarray:
        bitmap = np.zeros(1 << _FILTER_BITS, bool)
        bitmap[self.keys % len(bitmap)] = True
        return bitmap

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and feature index of every feature occurrence."""
        term_ids, key_term_ids, keys = _extract_features(words)
        candidates = np.flatnonzero(self._may_hold[keys & (len(self._may_hold) - 1)])
        features = np.searchsorted(self.keys, keys[candidates]) % max(len(self.keys), 1)
        in_vocab = self.keys[features] == keys[candidates]
        hits = pd.DataFrame(
            {
                "spelling": key_term_ids[candidates[in_vocab]],
                "feature": features[in_vocab],
            }
        )
        word_indices = np.flatnonzero(np.isin(term_ids, hits["spelling"]))
        occurrences = pd.DataFrame(
            {"spelling": term_ids[word_indices], "word": word_indices}
        ).merge(hits)
        return occurrences["word"].to_numpy(), occurrences["feature"].to_numpy()


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level toxicity scorer with at most ``max_features`` weights."""

    vocabulary: Vocabulary
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that at least one sentence is toxic, or 0 for a text with no words."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text, lambda texts: broadcast_model.value.score_texts(texts), "double"
        )

    def score_texts(self, texts: pa.Array) -> pa.Array:
        words = _tokenize_lowercase(texts)
        sentence_ids, sentence_rows = _index_sentences(words)
        word_indices, features = self.vocabulary.find(words)
        weight_sums = np.bincount(
            sentence_ids[word_indices], self.weights[features], len(sentence_rows)
        )
        return pa.array(
            1
            - np.exp(
                -np.bincount(sentence_rows, _sentence_hazard(weight_sums), len(texts))
            )
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a toxicity model on a sample of at most ``max_examples`` labelled documents.

    Spark counts the sample's features and selects the ``max_features`` most predictive. Only their
    occurrences are collected to the driver. With no toxic examples, the model flags nothing as toxic.
    """
    sample = materialize(
        sample_labelled_texts(documents, labels, label_col, max_examples), "examples"
    )
    vocabulary, strengths = _select_features(sample, max_features)
    bag_schema = "sentence_of array<int>, features array<int>"
    bag = map_texts(
        col("text"), partial(_build_sentence_features, vocabulary), bag_schema
    ).alias("bag")
    bags = sample.select(xxhash64("text").alias("order"), "label", bag).select(
        "order", "label", "bag.*"
    )
    weights = _fit_noisy_or(bags.toArrow().sort_by("order"), WEIGHT_PENALTY / strengths)
    return ToxicityModel(Vocabulary(vocabulary.keys[weights > 0]), weights[weights > 0])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id`` and toxicity ``score`` of each row."""
    return documents.select("doc_id", model.score(col("text")).alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns."""
    return documents.where(model.score(col("text")) < threshold)


def find_toxic_sentences(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``sentence_no``, ``sentence`` and ``score`` for sentences reaching ``threshold``.

    Sentences are numbered from 0 and keep their whitespace, so splitting is lossless. A sentence
    never scores higher than its document, so only documents that reach the threshold are split.
    """
    toxic_docs = documents.select("doc_id", "text").where(
        model.score(col("text")) >= threshold
    )
    exploded = posexplode(split(sanitize_text(col("text")), _SENTENCE_BREAK_PATTERN))
    sentences = toxic_docs.select("doc_id", exploded.alias("sentence_no", "sentence"))
    return sentences.withColumn("score", model.score(col("sentence"))).where(
        col("score") >= threshold
    )


def _tokenize_lowercase(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), WORD_BYTE_MASK)


def _index_sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's sentence index and each sentence's row index, skipping sentences with no words."""
    data = words.data
    terminators = np.flatnonzero(
        np.logical_or.reduce(
            [data == byte for byte in f"\n{SENTENCE_TERMINATORS}".encode()]
        )[:-1]
    )
    boundaries = terminators[
        (data[terminators] == ord("\n")) | ~NON_WHITESPACE_MASK[data[terminators + 1]]
    ]
    is_sentence_start = np.zeros(len(words.starts) + 1, bool)
    is_sentence_start[[0, *np.searchsorted(words.starts, boundaries).tolist()]] = True
    return np.cumsum(is_sentence_start[:-1]) - 1, words.rows[is_sentence_start[:-1]]


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's term id, followed by parallel arrays of term ids and their feature keys."""
    term_ids, term_hashes = pd.factorize(words.hashes(words.starts, words.ends))
    term_positions = np.empty(len(term_hashes), np.int64)
    term_positions[term_ids] = np.arange(len(term_ids))
    starts = words.starts[term_positions]
    ends = words.ends[term_positions]
    key_term_ids = [np.arange(len(term_hashes))]
    keys = [term_hashes]
    for suffix_len in range(1, MAX_SUFFIX_BYTES + 1):
        key_term_ids.append(
            np.flatnonzero(ends - starts - suffix_len >= MIN_STEM_BYTES)
        )
        keys.append(
            mix64(
                words.hashes(
                    starts[key_term_ids[-1]], ends[key_term_ids[-1]] - suffix_len
                )
            )
        )
    return term_ids, np.concatenate(key_term_ids), np.concatenate(keys).view(np.int64)


def _select_features(
    sample: DataFrame, max_features: int
) -> tuple[Vocabulary, np.ndarray]:
    """Return the features most predictive of label 1, and their association strengths."""
    num_texts, num_toxic = sample.agg(count("*"), count_if(col("label") == 1)).first()
    partial_counts = map_batches(
        sample, _count_features, "key long, texts long, toxic long"
    )
    totals = partial_counts.groupBy("key").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    toxic_freq = col("toxic")
    non_toxic_freq = col("texts") - col("toxic")
    lift = (toxic_freq / max(num_toxic, 1)) / (
        (non_toxic_freq + 0.5) / (num_texts - num_toxic + 1)
    )
    candidates = totals.where((toxic_freq >= MIN_TOXIC_TEXTS) & (lift >= MIN_LIFT))
    scored = candidates.select("key", (toxic_freq * log(lift)).alias("strength"))
    top_features = (
        scored.orderBy(desc("strength"), "key")
        .limit(max_features)
        .toArrow()
        .sort_by("key")
    )
    return (
        Vocabulary(top_features["key"].to_numpy()),
        top_features["strength"].to_numpy(),
    )


def _count_features(batches: Batches) -> Batches:
    """Count, per slice, the ``texts`` containing each feature and how many of those are ``toxic``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
            words = _tokenize_lowercase(batch["text"][row_slice])
            term_ids, key_term_ids, keys = _extract_features(words)
            doc_terms = pd.DataFrame(
                {"row": words.rows, "spelling": term_ids}
            ).drop_duplicates()
            features = pd.DataFrame({"spelling": key_term_ids, "key": keys})
            pairs = doc_terms.merge(features).drop_duplicates(["row", "key"])
            labels = pd.Series(
                batch["label"][row_slice].to_numpy()[pairs["row"]],
                pairs["key"],
                np.int64,
            )
            counts = labels.groupby("key", sort=False).agg(texts="size", toxic="sum")
            yield pa.RecordBatch.from_pandas(counts.reset_index())


def _build_sentence_features(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Return the sentence number and feature index of every feature occurrence in each text."""
    words = _tokenize_lowercase(texts)
    sentence_ids, sentence_rows = _index_sentences(words)
    word_indices, features = vocabulary.find(words)
    order = np.lexsort((features, word_indices))
    word_indices, features = word_indices[order], features[order]
    sentence_offsets = np.searchsorted(sentence_rows, np.arange(len(texts) + 1))
    offsets = np.searchsorted(words.rows[word_indices], np.arange(len(texts) + 1))
    sentence_numbers = (
        sentence_ids[word_indices] - sentence_offsets[words.rows[word_indices]]
    )
    fields = [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (sentence_numbers, features)
    ]
    return pa.StructArray.from_arrays(fields, ["sentence_of", "features"])


def _sentence_hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - p)`` for each sentence, which is additive across a document's sentences."""
    return np.logaddexp(0, weight_sums - MIDPOINT) - np.logaddexp(0, -MIDPOINT)


def _fit_noisy_or(bags: pa.Table, penalties: np.ndarray) -> np.ndarray:
    """Maximize the penalized likelihood of the document labels using projected Adam."""
    is_toxic = bags["label"].to_numpy() == 1
    num_features = len(penalties)
    rng = np.random.default_rng(0)
    features = pc.list_flatten(bags["features"]).to_numpy()
    feature_rows = np.repeat(
        np.arange(len(bags)), pc.list_value_length(bags["features"]).to_numpy()
    )
    sentence_keys = feature_rows << 32 | pc.list_flatten(bags["sentence_of"]).to_numpy()
    unique_sentence_keys, sentence_ids = np.unique(sentence_keys, return_inverse=True)
    sentence_rows = unique_sentence_keys >> 32
    doc_features, doc_feature_ids = np.unique(
        feature_rows << 32 | features, return_inverse=True
    )

    def compute_gradient(weights: np.ndarray, log_leak: float) -> np.ndarray:
        keep_mask = (rng.random(len(doc_features)) >= DROPOUT)[
            doc_feature_ids
        ] | ~is_toxic[feature_rows]
        weight_sums = np.bincount(
            sentence_ids, weights[features] * keep_mask, len(sentence_rows)
        )
        doc_hazards = np.bincount(
            sentence_rows, _sentence_hazard(weight_sums), len(bags)
        ) + np.exp(log_leak)
        grad_hazards = np.where(
            is_toxic, -1 / np.expm1(np.clip(doc_hazards, 1e-12, 100)), 1
        )
        grad_sums = grad_hazards[sentence_rows] / (1 + np.exp(MIDPOINT - weight_sums))
        grad_weights = (
            np.bincount(features, grad_sums[sentence_ids] * keep_mask, num_features)
            + penalties
        )
        return np.append(grad_weights, grad_hazards.sum() * np.exp(log_leak))

    params = np.append(np.full(num_features, INITIAL_WEIGHT), np.log(INITIAL_LEAK))
    moment1 = np.zeros(num_features + 1)
    moment2 = np.zeros(num_features + 1)
    for step in range(1, TRAINING_STEPS + 1):
        grad = compute_gradient(params[:-1], params[-1])
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        params -= (
            LEARNING_RATE
            * (moment1 / (1 - 0.9**step))
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1]
