"""Select labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from wordtide.llm.tasks import sanitize_text


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return a deterministic sample of at most ``max_examples`` distinct texts with a 0 or 1 ``label``.

    Sampling by a hash of ``doc_id`` bounds the broadcast size. Labels that are null, are not 0 or 1,
    or have no matching document are ignored. If rows with the same id or the same text have
    conflicting labels, the label is 1.
    """
    valid_labels = labels.filter(col(label_col).cast("int").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col(label_col).cast("int")).alias("label")
    )
    matched_labels = doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated = texts.groupBy("doc_id", "label").agg(
        F.max(sanitize_text(col("text"))).alias("text")
    )
    return deduplicated.groupBy("text").agg(F.max("label").alias("label"))
