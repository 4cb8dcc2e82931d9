"""A persisted inverted index that maps each word to its files and positions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, pmod, sort_array

from wordtide.functions.text import normalized_words
from wordtide.operators.lookup import join_lookup
from wordtide.operators.words import posexplode_words
from wordtide.storage import materialize

COLUMNS = (
    "word string, file_id bigint, count bigint, positions array<bigint>, files bigint"
)


@dataclass(frozen=True)
class WordIndex:
    """An inverted index with one row per word and file. Lookups prune to one bucket and use data skipping."""

    path: str
    buckets: int = 16

    def build(self, documents: DataFrame) -> None:
        """Index ``file_id, line`` rows into a new directory, where ``line`` is the file's full text."""
        postings = (
            posexplode_words(documents, normalized_words, ["file_id"])
            .groupBy("word", "file_id")
            .agg(
                count("*").alias("count"),
                sort_array(collect_list("pos")).alias("positions"),
            )
        )
        postings = materialize(postings, "postings")
        doc_frequencies = postings.groupBy("word").agg(count("*").alias("files"))
        index = join_lookup(postings, doc_frequencies, ["word"]).withColumn(
            "bucket", self._bucket(col("word"))
        )
        # Rebalance so that a bucket skewed by a frequent word is split across multiple files.
        sorted_index = index.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "word"
        )
        sorted_index.write.partitionBy("bucket").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full index."""
        return self._stored(spark).drop("bucket")

    def find(self, spark: SparkSession, word: str) -> DataFrame:
        """Return the postings for ``word``."""
        bucket_postings = self._stored(spark).filter(
            col("bucket") == self._bucket(lit(word))
        )
        return bucket_postings.filter(col("word") == word).drop("bucket")

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"{COLUMNS}, bucket int").parquet(self.path)

    def _bucket(self, word: Column) -> Column:
        return pmod(F.hash(word), lit(self.buckets))
