"""Helpers for reading a corpus and joining per-document results back to its full rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from wordtide.sources.capture import repartition_small_scan
from wordtide.storage import Location


@dataclass(frozen=True)
class Corpus:
    """Reader for the corpus tables stored at ``<folder>/<name>.parquet``.

    ``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``; ``embeddings`` has ``vec_id`` and ``embedding``; ``pages`` has ``page_id``, ``url`` and
    ``html``.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table without repartitioning it."""
        return self.spark.read.parquet(self._path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning small scans to parallelize compute-heavy work."""
        return repartition_small_scan(
            self.table(name), Location(self.spark, self._path(name))
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def document_key(*content_columns: str) -> Column:
    """Build a compact, non-null key that distinguishes documents even with null or duplicate ids.

    Rows with equal ``doc_id`` and ``content_columns`` values share a key. Keys sort by id, nulls last.
    """
    hash_inputs = [
        expr for name in content_columns for expr in (col(name).isNull(), col(name))
    ]
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64(*hash_inputs).alias("content"),
    )


def deduplicate_by_key(documents: DataFrame, key: Column) -> DataFrame:
    """Return one full ``row`` struct per ``key``. Duplicates are combined before the shuffle."""
    # Keys read back from Parquet have nullable fields. Match that type to avoid an extra shuffle in joins.
    nullable_key = key.cast(documents.select(key).schema[0].dataType.simpleString())
    return documents.select(
        nullable_key.alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
