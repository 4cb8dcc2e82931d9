"""The event-time column used for windowing.

Spark's watermark starts at the 1970 epoch and treats anything up to then as late. Streams with
recorded timestamps are therefore watermarked on ``CLOCK_COL``, a copy of the event time shifted so
that year 1 falls after 1970. Windows use that column, and their bounds are shifted back on output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, window

from wordtide.functions.times import add_seconds

CLOCK_COL = "_clock"
CLOCK_LEAD_SECONDS = 720_000 * 86_400


@dataclass(frozen=True)
class Timeline:
    """A timestamp ``column`` shifted ``lead_seconds`` ahead of the actual event time."""

    column: str
    lead_seconds: int = 0

    @classmethod
    def of(cls, df: DataFrame, time_col: str = "arrived_at") -> "Timeline":
        """Return a timeline on ``CLOCK_COL`` if present, otherwise on the unshifted ``time_col``."""
        return (
            cls(CLOCK_COL, CLOCK_LEAD_SECONDS)
            if CLOCK_COL in df.columns
            else cls(time_col)
        )

    def reading(self, event_time: Column) -> Column:
        return add_seconds(event_time, self.lead_seconds)

    def true_time(self, shifted_time: Column) -> Column:
        return (
            add_seconds(shifted_time, -self.lead_seconds)
            if self.lead_seconds
            else shifted_time
        )

    def windows(
        self, seconds: int, slide_seconds: int | None = None, of: str | None = None
    ) -> Column:
        """Assign timestamps, or the shorter windows in ``of``, to windows aligned to the actual epoch."""
        slide = slide_seconds or seconds
        durations = (
            f"{duration} seconds"
            for duration in (seconds, slide, self.lead_seconds % slide)
        )
        return window(of or self.column, *durations)

    def with_bounds(self, windowed: DataFrame) -> DataFrame:
        """Replace the leading ``window`` column with unshifted ``window_start`` and ``window_end``."""
        bounds = (
            self.true_time(col("window")[bound]).alias(f"window_{bound}")
            for bound in ("start", "end")
        )
        return windowed.select(*bounds, *windowed.columns[1:])
