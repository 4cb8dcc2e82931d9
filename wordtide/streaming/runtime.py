"""Helpers for starting and stopping streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wordtide.session import SHUFFLE_PARTITIONS_KEY, get_parallelism, settings
from wordtide.sinks.base import Sink
from wordtide.storage import Location

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# Per-word state can outgrow the heap, so it is stored in RocksDB and commits upload only a changelog.
# Session windows are merged before the shuffle so that a busy connection does not overload one task.
STATE_DEFAULTS = {
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STREAMING_CONF_PREFIX}.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a local disk Hadoop already writes checksums, and the default checkpoint file manager forks a
# process for each rename.
LOCAL_DISK_DEFAULTS = {
    f"{_STREAMING_CONF_PREFIX}.checkpoint.fileChecksum.enabled": "false",
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class LateRowsError(RuntimeError):
    """Raised when late rows were dropped by the watermark, leaving the results incomplete."""


def write_stream(
    df: DataFrame, sink: Sink, checkpoint: str, output_mode: str = "append"
) -> StreamingQuery:
    """Start writing a stream to a sink, resuming from the checkpoint if it exists."""
    return _start_query(
        df.sparkSession, sink.stream_writer(df).outputMode(output_mode), checkpoint
    )


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` with each micro-batch and its ID."""
    aqe_conf = {
        _AQE_ENABLED_KEY: df.sparkSession.conf.get(_AQE_ENABLED_KEY),
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution (AQE) for stateful plans. The handler's own plans
        # are stateless and need AQE to split skewed joins.
        with settings(batch_df.sparkSession, aqe_conf):
            handler(batch_df, batch_id)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(df.sparkSession, writer, checkpoint)


def process_available_input(query: StreamingQuery) -> None:
    """Process all available input. Raise ``LateRowsError`` if recent batches dropped late rows."""
    query.processAllAvailable()
    operators = (
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if late_row_count := sum(
        operator.numRowsDroppedByWatermark for operator in operators
    ):
        raise LateRowsError(
            f"{late_row_count} rows came later than the stream's slack allows; rerun it with more"
        )


def drain(query: StreamingQuery) -> None:
    """Process all available input, then stop the query."""
    try:
        process_available_input(query)
    finally:
        query.stop()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a DataFrame for reuse across writes. Lost blocks are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> StreamingQuery:
    """Start a query, applying the streaming defaults for any config keys not set on the session."""
    defaults = STATE_DEFAULTS | {SHUFFLE_PARTITIONS_KEY: str(get_parallelism(spark))}
    if Location(spark, checkpoint).is_on_local_disk():
        defaults |= LOCAL_DISK_DEFAULTS
    unset_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with settings(
        spark,
        unset_defaults | {f"{_STREAMING_CONF_PREFIX}.multipleWatermarkPolicy": "min"},
    ):
        return writer.option("checkpointLocation", checkpoint).start()
