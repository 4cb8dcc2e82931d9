"""Event-time windows closed by an arrival-time watermark."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from wordtide.functions.times import MICROS_PER_SECOND, micros_between, window_start
from wordtide.operators.timeline import CLOCK_COL
from wordtide.operators.windows import window_word_count
from wordtide.streaming.clock import (
    WATERMARK_STEP_SECONDS,
    with_clock_watermark,
    deduplicate_within_watermark,
    with_window_time,
)


@dataclass(frozen=True)
class EventTimeWindows:
    """Tumbling windows on ``created_at`` that accept records up to ``wait_seconds`` after the window ends.

    Records are deduplicated on the ``identity`` columns, if any are given.
    """

    seconds: int
    wait_seconds: int
    identity: Sequence[str] = ()

    def count_words(self, lines_df: DataFrame) -> DataFrame:
        """Count words per window for the lines that arrive on time.

        With a watermark on ``created_at``, one future-dated record would make all others late.
        The watermark therefore tracks arrival time, and windows are assigned by event time.
        """
        is_on_time = self._is_on_time()
        window_time = when(is_on_time, col("created_at")).otherwise(col("arrived_at"))
        masked_df = self._arrivals(lines_df).withColumn(
            "line", when(is_on_time, col("line"))
        )
        return window_word_count(with_window_time(masked_df, window_time), self.seconds)

    def set_aside(self, records_df: DataFrame) -> DataFrame:
        """Return the records that have no event time or arrived too late to be counted."""
        return self._arrivals(records_df.filter(~self._is_on_time())).drop(CLOCK_COL)

    def _arrivals(self, df: DataFrame) -> DataFrame:
        watermarked_df = with_clock_watermark(
            df, slack_seconds=self.wait_seconds + WATERMARK_STEP_SECONDS
        )
        return (
            deduplicate_within_watermark(watermarked_df, self.identity)
            if self.identity
            else watermarked_df
        )

    def _is_on_time(self) -> Column:
        elapsed_micros = micros_between(
            window_start(col("created_at"), self.seconds), col("arrived_at")
        )
        return (
            elapsed_micros <= (self.seconds + self.wait_seconds) * MICROS_PER_SECOND
        ).eqNullSafe(True)
