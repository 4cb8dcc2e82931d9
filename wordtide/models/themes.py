"""Discover the topics (themes) of a text corpus with latent Dirichlet allocation."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unwrap_udt,
)

from wordtide.functions.arrays import bind_once
from wordtide.functions.text import normalized_words
from wordtide.models.lda import LdaModel, fit_lda
from wordtide.operators.ranking import top_n_per_group
from wordtide.session import get_parallelism, settings
from wordtide.storage import materialize
from wordtide.streaming.runtime import cached

# IDF floor: the weight of a word found in every document, relative to a word found in only one.
MIN_WEIGHT = 0.001
# Spark initializes each topic matrix entry to about 1. The corpus weight must match that, or one topic dominates.
MIN_WEIGHT_PER_CELL = 1
# Prior weight of each topic matrix entry. Kept small because many buckets may be unused.
TOPIC_WORD_PRIOR = 0.01
# A passage can have thousands of non-zero buckets, so build the cache in small batches.
CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.batchSize": "512"}


@dataclass(frozen=True)
class HashedLda:
    """Online variational LDA with ``themes * buckets`` parameters regardless of corpus size.

    Feature hashing maps every word to a bucket, so no words are dropped however large the
    vocabulary is. Common words are uninformative and are down-weighted by IDF. Long documents are
    split into passages because inference cost grows much faster than document length.
    """

    themes: int = 8
    main_words: int = 10
    buckets: int = 1 << 16
    passage_words: int = 4096
    passes: int = 12
    seed: int = 42

    def describe(self, texts_df: DataFrame, id_col: str) -> DataFrame:
        """Return one row per non-empty document and ``theme``, with the topic's ``share`` and ``main_words``.

        Each document's shares sum to 1.
        """
        passages_df = materialize(self._passages(texts_df, id_col), "passages")
        if passages_df.isEmpty():
            dtypes = {"theme": "int", "share": "double", "main_words": "array<string>"}
            return passages_df.select(
                id_col, *(lit(None).cast(dtypes[name]).alias(name) for name in dtypes)
            )

        counts_df = self._count(passages_df).select(
            id_col, size("words").alias("size"), "counts"
        )
        with settings(texts_df.sparkSession, CACHE_SETTINGS), cached(counts_df):
            idf_weights = self._weights(counts_df)
            scaler = ElementwiseProduct(
                scalingVec=idf_weights, inputCol="counts", outputCol="features"
            )
            features_df = scaler.transform(counts_df).drop("counts")
            model = fit_lda(
                features_df,
                self.themes,
                self.buckets,
                self.passes,
                TOPIC_WORD_PRIOR,
                self.seed,
            )
            inferred_df = materialize(model.transform(features_df), "mixes")

        topic_share = posexplode("shares").alias("theme", "share")
        by_doc_topic = inferred_df.select(id_col, "size", topic_share).groupBy(
            id_col, "theme"
        )
        shares_df = by_doc_topic.agg(
            (F.sum(col("share") * col("size")) / F.sum("size")).alias("share")
        )
        labelled_df = shares_df.join(
            broadcast(self._name_themes(passages_df, model)), "theme"
        )
        return labelled_df.select(id_col, "theme", "share", "main_words")

    def _passages(self, texts_df: DataFrame, id_col: str) -> DataFrame:
        """Split each document's ``words`` into rows of at most ``passage_words``, then repartition."""

        def chunk_words(words: Column) -> Column:
            starts = sequence(
                lit(1), greatest(size(words), lit(1)), lit(self.passage_words)
            )
            return transform(
                starts, lambda start: F.slice(words, start, self.passage_words)
            )

        passages = posexplode(
            bind_once(normalized_words(col("line")), chunk_words)
        ).alias("place", "words")
        passages_df = texts_df.select(id_col, passages).filter(size("words") > 0)
        return passages_df.repartition(
            get_parallelism(texts_df.sparkSession), id_col, "place"
        ).drop("place")

    def _count(self, words_df: DataFrame) -> DataFrame:
        return HashingTF(
            inputCol="words", outputCol="counts", numFeatures=self.buckets
        ).transform(words_df)

    def _weights(self, counts_df: DataFrame) -> np.ndarray:
        """Compute per-bucket IDF weights, scaled so the mean weight per occurrence is at least 1."""
        summary = Summarizer.metrics("count", "sum", "numNonZeros").summary(
            counts_df["counts"]
        )
        ((num_docs, term_counts, doc_freqs),) = counts_df.select(summary).first()
        idf = np.log((1 + num_docs) / (1 + doc_freqs.toArray())) / np.log(1 + num_docs)
        weights = np.maximum(idf, MIN_WEIGHT)
        target_total = max(
            term_counts.toArray().sum(),
            MIN_WEIGHT_PER_CELL * self.themes * self.buckets,
        )
        return weights * target_total / term_counts.dot(weights)

    def _name_themes(self, passages_df: DataFrame, model: LdaModel) -> DataFrame:
        """Return the top words per ``theme``. Words in the same bucket split its weight by their counts."""
        vocab_df = (
            passages_df.select(explode("words").alias("word")).groupBy("word").count()
        )
        hashed_df = self._count(vocab_df.withColumn("words", array("word")))
        word_buckets_df = hashed_df.select(
            "word", "count", unwrap_udt("counts")["indices"][0].alias("bucket")
        )
        bucket_share = col("count") / F.sum("count").over(Window.partitionBy("bucket"))

        bucket_weights = pa.FixedSizeListArray.from_arrays(
            model.cells.T.ravel(), self.themes
        )
        columns = {
            "bucket": np.arange(self.buckets),
            "weights": bucket_weights.cast(pa.list_(pa.float64())),
        }
        buckets_df = passages_df.sparkSession.createDataFrame(pa.table(columns))
        weighted_df = word_buckets_df.withColumn("part", bucket_share).join(
            broadcast(buckets_df), "bucket"
        )
        scores_df = weighted_df.select(
            "word", "part", posexplode("weights").alias("theme", "weight")
        )
        order_by = [desc(col("weight") * col("part")), "word"]
        top_words_df = top_n_per_group(scores_df, ["theme"], order_by, self.main_words)
        ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
        return top_words_df.groupBy("theme").agg(ranked_words.alias("main_words"))
