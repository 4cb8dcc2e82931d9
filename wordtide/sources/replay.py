"""Replay recorded rows through a streaming job in chronological order.

Storage order is arbitrary, but windows and running aggregates need time to advance monotonically.
A replay range-partitions the rows into slices and releases one slice per micro-batch.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from wordtide.operators.blocks import compute_quantile_blocks
from wordtide.session import get_parallelism, settings
from wordtide.sources.files import UNLIMITED_FILE_AGE_OPTIONS
from wordtide.storage import Location, ScratchFolder
from wordtide.streaming.runtime import process_available_input, drain

JobStarter = Callable[[], StreamingQuery]
"""Starts a job's query, using the same checkpoint on every call."""

# Sentinel in epoch seconds, far beyond any date that a table can hold.
END_OF_TIME = 10**12

MIN_FILE_ROWS = 4096
MAX_SLICES_PER_WRITER = 8
NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"


class Replay:
    """A bounded ``stream`` with batches ordered by the ``order`` column. Run it with ``run_replays``.

    Rows with equal ``order`` values always share a batch. Rows within a batch are unordered.
    """

    def __init__(self, stream: DataFrame, order: str, scratch: ScratchFolder):
        self.spark = stream.sparkSession
        self.stream = stream
        self._order = order
        self._scratch = scratch
        slice_dirs = (
            name for name in self._at("held").names() if name.startswith("slice=")
        )
        self._held = sorted(int(name.removeprefix("slice=")) for name in slice_dirs)
        self._at("ended").make_folder()

    @classmethod
    def in_slices(
        cls,
        df: DataFrame,
        num_slices: int,
        order: str = "arrived_at",
        preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> "Replay":
        """Create a replay of ``df`` with up to ``num_slices`` batches of similar size.

        ``preprocess`` is applied after the slice boundaries are computed, so it is evaluated only once.
        """
        spark = df.sparkSession
        slice_id, row_count = compute_quantile_blocks(df, order, num_slices)
        scratch = ScratchFolder(spark, "replay")
        staging_path = f"{scratch.path}/held"
        released_path = f"{scratch.path}/released"
        sliced_df = preprocess(df).withColumn("slice", slice_id)
        if num_slices > MAX_SLICES_PER_WRITER:
            # Without rebalancing, every task might write a small file for every slice.
            sliced_df = sliced_df.hint("rebalance", "slice")
        # Write enough files per slice for full read parallelism, even with few writer tasks.
        rows_per_file = max(
            row_count // (num_slices * get_parallelism(spark)), MIN_FILE_ROWS
        )
        sliced_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            "slice"
        ).parquet(staging_path)

        Location(spark, released_path).make_folder()
        reader = spark.readStream.options(
            recursiveFileLookup=True, **UNLIMITED_FILE_AGE_OPTIONS
        )
        return cls(
            reader.schema(sliced_df.drop("slice").schema).parquet(released_path),
            order,
            scratch,
        )

    @property
    def slices_left(self) -> int:
        return len(self._held)

    def with_final_tick(self, stream: DataFrame | None = None) -> DataFrame:
        """Append a tick (heartbeat row) after the last slice so that every window closes.

        ``stream`` defaults to the replay's own, but can be a downstream one in a chain of jobs. In
        both cases its time column must be the replay's order column.
        """
        df = self.stream if stream is None else stream
        end_marker_df = self.spark.readStream.text(self._at("ended").path)
        tick_df = end_marker_df.select(
            timestamp_seconds(col("value").cast("long")).alias(self._order)
        )
        return df.unionByName(tick_df, allowMissingColumns=True)

    def release_slice(self) -> None:
        """Move the next slice into the stream's input directory."""
        slice_id = self._held.pop(0)
        self._at(f"held/slice={slice_id}").move_to(self._at(f"released/{slice_id}"))

    def release_rest(self) -> None:
        """Release all remaining slices. Jobs must be stopped, or they could read the final tick first."""
        while self._held:
            self.release_slice()
        self._at("ended/notice").make_file(str(END_OF_TIME).encode())

    def close(self) -> None:
        """Delete the temporary slice files."""
        self._scratch.discard()

    def _at(self, relative_path: str) -> Location:
        return Location(self.spark, f"{self._scratch.path}/{relative_path}")


def run_replays(replays: Sequence[Replay], *jobs: JobStarter) -> None:
    """Run the jobs until all replayed rows are processed. List chained jobs upstream first.

    The jobs are stopped before the last slice, then resume from their checkpoints to process it
    together with the final tick.
    """
    _replay_all_but_last_slices(replays, jobs)
    for replay in replays:
        replay.release_rest()
    for start_job in jobs:
        with settings(replays[0].spark, {NO_DATA_BATCHES_KEY: "true"}):
            query = start_job()
        drain(query)
    for replay in replays:
        replay.close()


def _replay_all_but_last_slices(
    replays: Sequence[Replay], jobs: Sequence[JobStarter]
) -> None:
    with ExitStack() as stack:
        queries: list[StreamingQuery] = []
        while pending_replays := [
            replay for replay in replays if replay.slices_left > 1
        ]:
            for replay in pending_replays:
                replay.release_slice()
            for i, start_job in enumerate(jobs):
                if i == len(queries):
                    # Emit closed windows with the next slice, saving one no-data batch per slice.
                    with settings(replays[0].spark, {NO_DATA_BATCHES_KEY: "false"}):
                        queries.append(start_job())
                    stack.callback(queries[i].stop)
                process_available_input(queries[i])
