"""Tests for the quality and toxicity classifiers: held-out accuracy, label leakage and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.helpers import collect_sorted, read_capture_rows
from tests.llm.samples import (
    INSULTS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from wordtide.llm import plans, quality_classifier, toxicity
from wordtide.llm.training import is_in_fold, sample_labelled_texts

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
PLANS = {
    "quality": (plans.quality_scores, 4, 2, 0.7),
    "toxic": (plans.toxicity_scores, 5, 0, 0.5),
}


def insert_insult(text, seed):
    rng, words = random.Random(seed), text.split(" ")
    words.insert(
        rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "s", "ish"])
    )
    return " ".join(words)


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [
        (
            n,
            (
                generate_prose(n)
                if n % 3
                else " | ".join(split_on_whitespace(generate_prose(n)))
            ),
        )
        for n in range(90)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 3 > 0), None) for n in range(90)], LABEL_SCHEMA
    )
    return quality_classifier.fit_quality_model(
        with_conflicting_columns(documents(spark, rows)),
        with_conflicting_columns(labels_df),
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (n, generate_prose(n) if n % 5 else insert_insult(generate_prose(n), n))
        for n in range(300)
    ]
    labels_df = spark.createDataFrame(
        [(n, None, int(n % 5 == 0)) for n in range(301)], LABEL_SCHEMA
    )
    return toxicity.fit_toxicity_model(
        with_conflicting_columns(documents(spark, [*rows, (300, None)])),
        with_conflicting_columns(labels_df),
    )


@pytest.mark.parametrize(
    ("label", "least_accuracy"), [("quality", 0.97), ("toxic", 0.92)]
)
def test_held_out_accuracy(spark, medium_capture, label, least_accuracy):
    plan, num_folds, held_out_fold, threshold = PLANS[label]
    true_labels = {
        row.doc_id: getattr(row, label)
        for row in read_capture_rows(medium_capture, "labels")
    }
    results = collect_sorted(plan(spark, medium_capture))
    assert len(results) == len(read_capture_rows(medium_capture, "documents"))
    for doc_id, held_out, score, predicted in results:
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % num_folds == held_out_fold
        )
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    predictions = {
        doc_id: predicted for doc_id, held_out, _, predicted in results if held_out
    }
    is_correct = [
        true_labels[doc_id] == predictions[doc_id]
        for doc_id in predictions.keys() & true_labels.keys()
    ]
    assert np.mean(is_correct) >= least_accuracy


@pytest.mark.parametrize("label", PLANS)
def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, small_capture, tmp_path, label
):
    plan, num_folds, held_out_fold, _ = PLANS[label]
    flipped_label = when(
        is_in_fold(num_folds, held_out_fold), 1 - col(label)
    ).otherwise(col(label))
    labels_df = spark.read.parquet(f"{small_capture}/labels.parquet").withColumn(
        label, flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(f"{small_capture}/documents.parquet").select(
        "doc_id", "text"
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    before, after = (
        dict(collect_sorted(plan(spark, corpus_dir), "doc_id", "score"))
        for corpus_dir in (small_capture, str(tmp_path))
    )
    assert after == pytest.approx(before, abs=1e-4)


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(
        spark,
        [
            (1, "a"),
            (1, "b"),
            (2, "c"),
            (3, "c"),
            (4, "d"),
            (5, "e"),
            (None, "f"),
            (7, None),
        ],
    )
    label_rows = [
        (1, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, None),
        (5, 9),
        (None, 1),
        (6, 1),
        (7, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    assert collect_sorted(sample_labelled_texts(docs, labels_df, "toxic", 10)) == [
        ("", 0),
        ("b", 0),
        ("c", 1),
    ]
    assert sample_labelled_texts(docs, labels_df, "toxic", 1).count() == 1


def test_quality_scores_match_brute_force_knn(spark, quality_model):
    texts = [
        " | ".join(split_on_whitespace(generate_prose(n, 29 - n // 10)))
        + " "
        + generate_prose(-n, n)
        for n in range(1, 300)
    ]
    vectors = quality_model.embed(quality_classifier.term_counts(pa.array(texts)))
    expected = []
    for similarities in vectors @ quality_model.examples.T:
        neighbours = np.argsort(-similarities)[: quality_classifier.NEIGHBOURS]
        weights = (
            similarities[neighbours].astype(float) ** quality_classifier.VOTE_POWER
        )
        expected.append(np.average(quality_model.labels[neighbours], weights=weights))
    scores_df = quality_classifier.score_quality(
        documents(spark, list(enumerate(texts))), quality_model
    )
    assert [score for _, score in collect_sorted(scores_df)] == pytest.approx(
        expected, abs=1e-4
    )
    assert expected[0] < 0.1 and expected[-1] > 0.9


def test_quality_classifier_handles_edge_cases(spark, quality_model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    scores = collect_sorted(quality_classifier.score_quality(docs, quality_model))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [score for doc_id, score in scores if doc_id in (1, 2, 3)] == [0, 0, 0]
    filtered_df = quality_classifier.filter_by_quality(docs, quality_model)
    assert filtered_df.dtypes == docs.dtypes
    assert filtered_df.filter("doc_id >= 8").count() == 5


def test_document_score_is_noisy_or_of_sentence_scores(spark, toxicity_model):
    sentences = [
        generate_prose(1, 4),
        "You NUMBSKULL!",
        "Ka lo\n",
        "Version 2.0?",
        generate_prose(2, 4),
    ]
    scores_df = toxicity.score_toxicity(
        documents(spark, list(enumerate([" ".join(sentences), *sentences]))),
        toxicity_model,
    )
    doc_score, *sentence_scores = (score for _, score in collect_sorted(scores_df))
    assert 1 - doc_score == pytest.approx(np.prod(1 - np.array(sentence_scores)))


def test_finds_toxic_sentences_with_unseen_word_forms(spark, toxicity_model):
    rows = [
        (1, "Ka lo mi. Élo dunderheaded ta!\nSu ta vo."),
        (2, generate_prose(500)),
        (3, f"{LONG_TEXT}\nNincompoop"),
    ]
    toxic_df = toxicity.find_toxic_sentences(documents(spark, rows), toxicity_model)
    assert collect_sorted(toxic_df, "doc_id", "sentence") == [
        (1, " Élo dunderheaded ta!"),
        (3, "Nincompoop"),
    ]


def test_detects_toxic_term_that_only_cooccurs_with_another_in_training(spark):
    toxic_suffixes = {0: "numbskull. Ka nincompoop", 5: "numbskull"}
    docs = documents(
        spark,
        [
            (n, f"{generate_prose(n)} {toxic_suffixes.get(n % 10, '')}")
            for n in range(300)
        ],
    )
    labels_df = docs.select("doc_id", (col("doc_id") % 5 == 0).alias("toxic"))
    model = toxicity.fit_toxicity_model(docs, labels_df)
    assert model.score_texts(pa.array(["Lo nincompoop mi."]))[0].as_py() > 0.5


def test_toxicity_classifier_handles_edge_cases(spark, toxicity_model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (30, "numbskull")])
    )
    scores = collect_sorted(toxicity.score_toxicity(docs, toxicity_model))
    assert [score for doc_id, score in scores if doc_id in (1, 2, 3)] == [0, 0, 0]
    filtered_df = toxicity.drop_toxic(docs, toxicity_model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted(filtered_df, "doc_id") == collect_sorted(
        documents(spark, EDGE_CASE_ROWS), "doc_id"
    )


def test_models_fit_without_labels_keep_non_empty_documents(spark):
    empty_docs = documents(spark, [])
    empty_labels = spark.createDataFrame([], LABEL_SCHEMA)
    quality_clf = quality_classifier.fit_quality_model(empty_docs, empty_labels)
    toxicity_clf = toxicity.fit_toxicity_model(empty_docs, empty_labels)
    for docs, expected in (
        (documents(spark, [(1, "some words"), (2, None)]), [(1,)]),
        (empty_docs, []),
    ):
        filtered_df = toxicity.drop_toxic(
            quality_classifier.filter_by_quality(docs, quality_clf), toxicity_clf
        )
        assert collect_sorted(filtered_df, "doc_id") == expected
