"""Bag-of-words topic classification for lines of text."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, size

from wordtide.functions.text import normalized_words
from wordtide.storage import materialize

NUM_FEATURES = 1 << 18
# Cap the model size: it has one parameter per (label, feature) pair and is sent to every executor.
MAX_MODEL_CELLS = 1 << 25
# Weights are scaled by this factor and rounded, so their sums are exact regardless of order.
WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class LineClassifier:
    """Multinomial naive Bayes over hashed word counts.

    Training is a single aggregation of integer values, so it is deterministic. Feature hashing bounds
    the model size regardless of the vocabulary, and prediction requires no shuffle.
    """

    labels: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def train(
        cls,
        lines_df: DataFrame,
        label: str,
        pseudocount: float = 6.0,
        features: int = NUM_FEATURES,
    ) -> "LineClassifier":
        """Fit a model that predicts the ``label`` column from ``line``, using ``features`` hash buckets.

        Raises ``ValueError`` if ``features`` times the number of labels exceeds ``MAX_MODEL_CELLS``.

        Each word's ``pseudocount`` is split across the labels in proportion to their token counts, so
        rare and unseen words favour no label. Spark smooths all labels equally, so this is done with
        class weights that balance the labels; the thresholds then restore the true class priors.
        """
        train_df = materialize(
            lines_df.select(label, _tokenize_line().alias("_words")), "examples"
        )
        token_counts_df = train_df.groupBy(label).agg(F.sum(size("_words")) + 1)
        max_labels = MAX_MODEL_CELLS // features
        token_counts = dict(token_counts_df.take(max_labels + 1))
        if len(token_counts) > max_labels:
            raise ValueError(
                f"{features} features allow at most {max_labels} labels; ask for fewer features"
            )
        if not token_counts:
            return cls([], None)
        labels = sorted(token_counts)
        class_weights = [
            float(WEIGHT_SCALE * sum(token_counts.values()) // token_counts[name])
            for name in labels
        ]
        indexed_df = StringIndexerModel.from_labels(labels, label, "_label").transform(
            train_df
        )
        estimator = NaiveBayes(
            featuresCol="_counts",
            labelCol="_label",
            weightCol="_weight",
            predictionCol="_prediction",
            probabilityCol="",
            rawPredictionCol="",
            smoothing=WEIGHT_SCALE * pseudocount,
            thresholds=class_weights,
        )
        weight = get(lit(class_weights), col("_label").cast("int"))
        features_df = _build_hashing_tf(features).transform(indexed_df)
        return cls(labels, estimator.fit(features_df.withColumn("_weight", weight)))

    def predict(self, lines_df: DataFrame, prediction_col: str) -> DataFrame:
        """Add the predicted label as ``prediction_col``, or null if the training set was empty."""
        if self.model is None:
            return lines_df.withColumn(prediction_col, lit(None).cast("string"))
        label = get(lit(self.labels), col("_prediction").cast("int"))
        features_df = _build_hashing_tf(self.model.numFeatures).transform(
            lines_df.withColumn("_words", _tokenize_line())
        )
        return self.model.transform(features_df).select(
            *lines_df.columns, label.alias(prediction_col)
        )


def _tokenize_line() -> Column:
    return normalized_words(coalesce("line", lit("")))


def _build_hashing_tf(features: int) -> HashingTF:
    return HashingTF(inputCol="_words", outputCol="_counts", numFeatures=features)
