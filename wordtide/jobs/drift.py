"""Drift monitoring that compares a stream's word distribution with a stored baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.text import normalized_words
from wordtide.operators.lookup import build_key_prefilter
from wordtide.operators.windows import window_word_count
from wordtide.operators.words import count_words
from wordtide.sinks.base import Sink
from wordtide.sinks.folder import ParquetSink
from wordtide.streaming.clock import with_clock_watermark
from wordtide.streaming.runtime import cached, for_each_batch

GROUP_KEYS = ["topic", "window_start"]


class DriftMonitor:
    """A baseline histogram of normalized words, and the job that holds a stream's windows against it."""

    def __init__(self, path: str):
        self._folder = ParquetSink(path)

    def store_baseline(self, lines: DataFrame) -> None:
        """Store the word counts of ``lines`` as the baseline, unless one already exists."""
        if not self._folder.holds(lines.sparkSession):
            self._folder.write(count_words(lines, normalized_words))

    def start(
        self, lines: DataFrame, sink: Sink, checkpoint: str, window_seconds: int = 5
    ) -> StreamingQuery:
        """Write one row of drift metrics per ``topic`` and window with words, when the window closes.

        Each row has the total ``occurrences``, the ``unknown_occurrences`` of words missing from the
        baseline, and the ``overlap`` of the two distributions: 0 if disjoint, 1 if identical.
        """
        spark = lines.sparkSession
        schema = "word string, count bigint"
        if not self._folder.holds(spark):
            raise FileNotFoundError(f"no baseline is stored in {self._folder.path}")
        (baseline_total,) = (
            self._folder.read(spark, schema)
            .agg(greatest(F.sum("count"), lit(1)))
            .first()
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # All counts for a window are emitted in the same micro-batch, so each comparison is complete.
            with cached(batch):
                baseline = build_key_prefilter(batch, ["word"])(
                    self._folder.read(batch.sparkSession, schema)
                )
                baseline_shares = baseline.select(
                    "word", (col("count") / baseline_total).alias("usual_share")
                )
                sink.write(_compare_to_baseline(batch, baseline_shares), batch_id)

        counts = window_word_count(
            with_clock_watermark(lines),
            window_seconds,
            splitter=normalized_words,
            by=["topic"],
        )
        return for_each_batch(counts, write_batch, checkpoint)


def _compare_to_baseline(counts: DataFrame, baseline_shares: DataFrame) -> DataFrame:
    window_totals = counts.groupBy(*GROUP_KEYS).agg(F.sum("count").alias("occurrences"))
    joined = counts.join(baseline_shares, "word", "left").join(
        window_totals, GROUP_KEYS
    )
    word_overlap = least(col("count") / col("occurrences"), zeroifnull("usual_share"))
    unknown_count = when(col("usual_share").isNull(), col("count")).otherwise(0)
    return joined.groupBy(*GROUP_KEYS, "occurrences").agg(
        F.sum(unknown_count).alias("unknown_occurrences"),
        least(F.sum(word_overlap), lit(1.0)).alias("overlap"),
    )
