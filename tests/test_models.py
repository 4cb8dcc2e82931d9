"""Models outperform naive baselines on held-out data without leaking it into training."""

import math
import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, udf

from tests.helpers import (
    BASE_TIME,
    timestamp_at,
    collect_sorted,
    split_normalized,
    read_capture_rows,
    decode_bytes,
)
from wordtide.models import lda
from wordtide.models.classifier import LineClassifier
from wordtide.models.forecast import VolumeForecaster
from wordtide.models.themes import HashedLda
from wordtide.plans import audits, estimates
from wordtide.session import settings
from wordtide.sources.files import from_lines


def test_classifier_beats_majority_class_baseline(spark, medium_capture):
    rows = read_capture_rows(medium_capture, "topic_records")
    arrivals = {
        (row.topic, row.partition_id, row.record_offset): row.arrived_at for row in rows
    }
    train_counts = Counter(
        topic for (topic, _, _), time in arrivals.items() if time < BASE_TIME
    )
    majority_topic = max(train_counts, key=train_counts.get)
    actual = collect_sorted(estimates.topic_classifier(spark, medium_capture))
    assert [row[:3] for row in actual] == sorted(
        key for key, time in arrivals.items() if time >= BASE_TIME
    )
    improvement = sum(
        (topic == predicted) - (topic == majority_topic)
        for topic, _, _, predicted in actual
    )
    assert improvement >= 0.15 * len(actual)


def test_predictions_are_deterministic_for_identical_lines(spark, awkward_capture):
    rows = read_capture_rows(awkward_capture, "topic_records")
    payloads = {
        (row.topic, row.partition_id, row.record_offset): row.payload for row in rows
    }
    predictions = defaultdict(set)
    for _ in range(2):
        for *key, predicted in collect_sorted(
            estimates.topic_classifier(spark, awkward_capture)
        ):
            predictions[payloads[tuple(key)]].add(predicted)
    assert {None, b""} <= set(predictions)
    assert all(len(topics) == 1 for topics in predictions.values())
    assert set.union(*predictions.values()) <= {
        row.topic for row in rows if row.arrived_at < BASE_TIME
    }


@pytest.mark.parametrize(
    ("examples", "predicted"), [([], None), ([("only", None)], "only")]
)
def test_classifier_handles_zero_or_one_training_example(spark, examples, predicted):
    classifier = LineClassifier.train(
        spark.createDataFrame(examples, "topic string, line string"), "topic"
    )
    predictions_df = classifier.predict(from_lines(spark, ["a", "", None]), "guess")
    assert collect_sorted(predictions_df, "guess") == [(predicted,)] * 3


def test_classifier_preserves_feature_count_or_raises(spark):
    train_df = spark.range(40).selectExpr(
        "string(id) AS topic", "concat('w', id) AS line"
    )
    assert (
        LineClassifier.train(train_df, "topic", features=1 << 12).model.numFeatures
        == 1 << 12
    )
    with pytest.raises(ValueError, match="at most 32 labels"):
        LineClassifier.train(train_df, "topic", features=1 << 20)


def test_forecast_beats_previous_window_baseline(spark, medium_capture):
    traffic = collect_sorted(
        audits.window_throughput(spark, medium_capture),
        "topic",
        "window_start",
        "records",
    )
    previous = {
        (topic, start.timestamp() + 5): records for topic, start, records in traffic
    }
    actual = collect_sorted(estimates.window_volume_forecast(spark, medium_capture))
    assert [row[:3] for row in actual] == [
        row for row in traffic if row[1] >= BASE_TIME
    ]
    error = sum(abs(forecast - records) for _, _, records, forecast in actual)
    baseline_error = sum(
        abs(previous[topic, start.timestamp()] - records)
        for topic, start, records, _ in actual
    )
    assert error <= 0.8 * baseline_error


@pytest.mark.parametrize(
    "train_until",
    [BASE_TIME, timestamp_at(-600)],
    ids=["erratic training", "no training"],
)
def test_forecasts_are_finite_and_non_negative(spark, awkward_capture, train_until):
    forecasts_df = estimates.window_volume_forecast(spark, awkward_capture, train_until)
    actual = collect_sorted(forecasts_df, "window_start", "forecast")
    assert actual[0][0] == train_until
    assert all(0 <= forecast < math.inf for _, forecast in actual)


def test_forecast_ignores_current_and_future_windows(spark):
    def run_forecast(spike):
        rows = [
            ("t", timestamp_at(5 * n), 10 + 30 * (n % 4 == 0) + spike * (n >= 6))
            for n in range(-40, 10)
        ]
        volumes_df = spark.createDataFrame(rows, ["topic", "window_start", "records"])
        forecaster = VolumeForecaster(window_seconds=5, cycle_windows=4)
        return collect_sorted(
            forecaster.forecast(volumes_df, lit(BASE_TIME)), "window_start", "forecast"
        )

    baseline = run_forecast(0)
    with_spike = run_forecast(500)
    assert baseline[:7] == with_spike[:7]
    assert baseline[7] != with_spike[7]
    assert [forecast for _, forecast in baseline[:4]] == pytest.approx(
        [40, 10, 10, 10], rel=0.05
    )


def test_lda_separates_two_vocabularies(spark):
    rng = random.Random(9)
    vocabularies = [[f"{prefix}{i}" for i in range(20)] for prefix in ("sea", "sky")]
    docs = [
        (doc_id, " ".join(["the", *rng.choices(vocabularies[doc_id % 2], k=30)]))
        for doc_id in range(60)
    ]
    df = spark.createDataFrame([*docs, (60, "the"), (61, None)], ["id", "line"])
    distributions = defaultdict(dict)
    for row in HashedLda(themes=2).describe(df, "id").collect():
        (prefix,) = {word[:3] for word in row.main_words}
        distributions[row.id][prefix] = row.share
    assert all(
        distributions[doc_id][("sea", "sky")[doc_id % 2]] > 0.9 for doc_id in range(60)
    )
    assert [
        sum(distribution.values()) for distribution in distributions.values()
    ] == pytest.approx([1] * 61)


def test_lda_separates_topics_with_only_rare_words(spark):
    rng = random.Random(3)
    vocabularies = [
        [f"{prefix}{i}" for i in range(10_000)] for prefix in ("sea", "sky")
    ]
    long_docs = [rng.sample(vocabularies[doc_id % 2], 2500) for doc_id in range(32)]
    # Each short document is one of the 20,000 words, so it gets a topic only if that word is modelled.
    docs = [["the", *words] for words in long_docs] + [
        [rng.choice(words)] for words in long_docs * 6
    ]
    df = spark.createDataFrame(enumerate(map(" ".join, docs)), ["id", "line"])
    dominant_topics = collect_sorted(
        HashedLda(themes=2).describe(df, "id").filter("share > 0.6"), "id", "main_words"
    )
    correct_ids = {
        doc_id
        for doc_id, words in dominant_topics
        if set(words) <= set(vocabularies[doc_id % 2])
    }
    assert correct_ids >= set(range(32)) and len(correct_ids) >= 0.85 * len(docs)


def test_topic_distribution_sums_to_one_for_files_with_words(spark, awkward_capture):
    files = read_capture_rows(awkward_capture, "text_files")
    totals_df = (
        estimates.file_themes(spark, awkward_capture)
        .groupBy("file_id")
        .agg(F.sum("share").alias("sum"))
    )
    expected = {
        row.file_id: 1 for row in files if split_normalized(decode_bytes(row.content))
    }
    assert dict(collect_sorted(totals_df)) == pytest.approx(expected)


def test_documents_without_words_have_no_topics(spark):
    assert (
        HashedLda()
        .describe(spark.createDataFrame([(1, "--")], ["id", "line"]), "id")
        .isEmpty()
    )


def test_each_passage_is_hashed_only_once(spark):
    hash_count = spark.sparkContext.accumulator(0)

    @udf("array<string>")
    def count_calls(words):
        hash_count.add(1)
        return words

    class InstrumentedLda(HashedLda):
        def _count(self, tokens_df):
            is_passages = "id" in tokens_df.columns
            return super()._count(
                tokens_df.withColumn("words", count_calls("words"))
                if is_passages
                else tokens_df
            )

    df = spark.createDataFrame(
        [(1, "a b c"), (1, "a b c"), (None, "c d")], "id long, line string"
    )
    topics_df = InstrumentedLda(
        themes=2, buckets=64, passage_words=2, passes=2
    ).describe(df, "id")
    assert Counter(row.id for row in topics_df.collect()) == {1: 2, None: 2}
    assert hash_count.value == 5


@pytest.mark.parametrize(
    "count", [1, 60], ids=["some passes draw nothing", "texts of many lengths"]
)
def test_lda_matches_spark_ml(spark, count):
    rng = random.Random(5)
    bags = [
        Counter(rng.choices(range(doc_id % 3, 300, 3), k=1 + 5 * doc_id))
        for doc_id in range(count)
    ]
    docs_df = spark.createDataFrame(
        [(Vectors.sparse(300, dict(bag)),) for bag in bags], ["features"]
    )
    options = {
        "topicConcentration": 0.01,
        "subsamplingRate": 1.0,
        "learningOffset": 1.0,
    }
    reference_model = LDA(k=3, maxIter=6, seed=7, **options).fit(docs_df)
    expected = [
        row.topicDistribution.toArray()
        for row in reference_model.transform(docs_df).collect()
    ]

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        model = lda.fit_lda(
            docs_df, themes=3, buckets=300, passes=6, cell_prior=0.01, seed=7
        )
        actual = [row.shares for row in model.transform(docs_df).collect()]
    assert model.cells.T == pytest.approx(reference_model.topicsMatrix().toArray())
    assert model.prior == pytest.approx(
        reference_model.estimatedDocConcentration().toArray()
    )
    assert np.array(actual) == pytest.approx(np.array(expected))


def test_batched_inference_matches_per_document_inference_in_fewer_steps(monkeypatch):
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 200, 300)
    total = lengths.sum()
    offsets = np.cumsum(lengths) - lengths
    bags = lda.Bags(rng.integers(0, 500, total), rng.random(total), offsets, lengths)
    model = rng.gamma(0.3, size=(500, 4)), np.full(4, 0.25), np.ones(4)
    digamma = Mock(wraps=lda._digamma)
    monkeypatch.setattr(lda, "_digamma", digamma)

    batched = lda.infer_topic_weights(bags, *model)
    batched_calls = digamma.call_count
    per_doc = [
        lda.infer_topic_weights(
            bags._replace(firsts=offsets[[n]], lengths=lengths[[n]]), *model
        )
        for n in range(300)
    ]
    assert batched == pytest.approx(np.concatenate(per_doc), rel=1e-9)
    assert 10 * batched_calls < digamma.call_count - batched_calls
