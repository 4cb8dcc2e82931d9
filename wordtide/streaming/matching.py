"""Match each request to its first response within a deadline, across two streams."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, unix_micros, when

from wordtide.functions.times import MICROS_PER_SECOND, micros_between
from wordtide.operators.running import running_aggregate
from wordtide.streaming.ordered import OrderedOperator


@dataclass(frozen=True)
class DeadlineMatcher(OrderedOperator):
    """Adds ``answered_at`` and ``delay_us`` to each request, or nulls if no response met the deadline.

    A response matches if it has the request's ``key`` and arrives 0 to ``deadline_seconds`` after
    it; one response can match many requests. An equi-join would produce every request-response
    pair for a hot key, so this is a forward as-of join: both streams are unioned and scanned in
    reverse time order, tracking the nearest response.

    A request is emitted once both streams have passed its deadline, and the state holds only rows
    whose deadline is still pending. Rows with a null key, such as heartbeats, only advance their
    stream's event time. Requests are deduplicated on all columns.
    """

    key: str
    deadline_seconds: int
    time: str = "arrived_at"

    def both_sides(self, requests_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        """Tag and union requests and responses to build the operator's input."""
        responses_df = responses_df.select(
            self.key, self.time, lit(False).alias("_is_request")
        )
        return requests_df.withColumn("_is_request", lit(True)).unionByName(
            responses_df, allowMissingColumns=True
        )

    def state_shape(self, df: DataFrame) -> DataFrame:
        return df

    def advance(self, df: DataFrame, state_df: DataFrame) -> DataFrame:
        events_df = df.unionByName(state_df)
        event_time = col(self.time)
        is_request = col("_is_request")
        max_event_times = [
            F.max(when(side, event_time)) for side in (is_request, ~is_request)
        ]
        watermark = when(
            max_event_times[0].isNotNull() & max_event_times[1].isNotNull(),
            least(*max_event_times),
        )
        is_finalized = (
            micros_between(event_time, events_df.agg(watermark).scalar())
            > self._deadline_micros
        )
        return self._nearest_answers(events_df).withColumn(
            "_settled", is_finalized.eqNullSafe(True)
        )

    def results(self, intermediate_df: DataFrame) -> DataFrame:
        return self._report(intermediate_df.filter("_settled").drop("_settled"))

    def next_state(self, intermediate_df: DataFrame) -> DataFrame:
        return intermediate_df.filter(~col("_settled")).drop("_settled", "answered_at")

    def apply(self, df: DataFrame) -> DataFrame:
        """Match requests in a static DataFrame, treating every request as finalized."""
        return self._report(self._nearest_answers(df))

    @property
    def _deadline_micros(self) -> int:
        return self.deadline_seconds * MICROS_PER_SECOND

    def _nearest_answers(self, events_df: DataFrame) -> DataFrame:
        event_time = col(self.time)
        is_request = col("_is_request")
        annotated_df = events_df.distinct().withColumns(
            {
                "_backwards": -unix_micros(event_time),
                "answered_at": when(~is_request, event_time),
            }
        )
        # Responses sort first on equal timestamps. The remaining request columns are tie-breakers,
        # so rows with the same timestamp can be split across blocks.
        tiebreaker_cols = [
            name
            for name in events_df.columns
            if name not in (self.key, self.time, "_is_request")
        ]
        order_cols = ["_backwards", "_is_request", *tiebreaker_cols]
        return running_aggregate(
            annotated_df, [self.key], order_cols, {"answered_at": F.min}
        ).drop("_backwards")

    def _report(self, events_df: DataFrame) -> DataFrame:
        requests_df = events_df.filter(col("_is_request") & col(self.key).isNotNull())
        delay_micros = micros_between(col(self.time), col("answered_at"))
        within_deadline = delay_micros <= self._deadline_micros
        return requests_df.drop("_is_request").withColumns(
            {
                "answered_at": when(within_deadline, col("answered_at")),
                "delay_us": when(within_deadline, delay_micros),
            }
        )
