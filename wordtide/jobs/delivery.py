"""Streaming jobs that publish records to topics and relay them between topics."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.headers import RECORD_ID_HEADER, get_header, get_record_time
from wordtide.operators.records import (
    POSITION_COLUMNS,
    position_id,
    decode_payloads,
    retry_dedup_key,
    to_records,
)
from wordtide.operators.words import Tokenizer
from wordtide.sinks.base import Sink
from wordtide.storage import Location
from wordtide.streaming.clock import deduplicate_within_watermark
from wordtide.streaming.runtime import cached, for_each_batch, write_stream
from wordtide.streaming.totals import first_occurrences, with_totals

# Maximum expected delay between a write and its retry.
RETRY_SECONDS = 600


def get_publisher_id(spark: SparkSession, checkpoint: str) -> str:
    """Get or create a publisher id that is unique to the checkpoint and stable across restarts."""
    id_dir = Location(spark, f"{checkpoint}/publisher")
    if not id_dir.names():
        Location(spark, f"{id_dir.path}/{uuid.uuid4().hex}").make_file(b"")
    return id_dir.names()[0]


def start_publish(
    lines: DataFrame,
    topic: Sink,
    checkpoint: str,
    record_id: str,
    time_col: str | None = None,
) -> StreamingQuery:
    """Publish each ``line`` unchanged, with the ``record_id`` and ``time_col`` columns as headers.

    The id is stable across write retries, so consumers can deduplicate on it.
    """
    return write_stream(to_records(lines, record_id, time_col), topic, checkpoint)


def with_publisher_time(records: DataFrame) -> DataFrame:
    """Set ``arrived_at`` to each record's publisher-assigned timestamp."""
    return records.withColumn("arrived_at", get_record_time())


def deduplicate_lines(
    records: DataFrame, slack_seconds: int = RETRY_SECONDS
) -> DataFrame:
    """Decode a stream of records into lines, dropping duplicates caused by write retries.

    Ids stay in state for at least ``slack_seconds`` and expire as ``arrived_at`` advances. With
    publisher timestamps, an older record is indistinguishable from a retry, and ``drain`` fails.
    """
    keyed = records.withColumn("_id", retry_dedup_key())
    return decode_payloads(
        deduplicate_within_watermark(keyed, ["_id"], slack_seconds).drop("_id")
    )


def start_relay(records: DataFrame, topic: Sink, checkpoint: str) -> StreamingQuery:
    """Republish each record's text at least once, without its key, headers or timestamp."""
    return write_stream(to_records(decode_payloads(records)), topic, checkpoint)


def start_fanout(
    records: DataFrame, router: Tokenizer, topics: Mapping[str, Sink], checkpoint: str
) -> StreamingQuery:
    """Publish each record's line once to every topic that ``router`` selects for it, if any.

    ``router`` returns an array of keys of ``topics``; an unknown name raises an error. The source is
    read once for all topics, and redeliveries are dropped. Output records use their source position
    as the record id, so consumers can deduplicate a batch that is retried after a partial write.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            for name, topic in topics.items():
                topic.write(
                    to_records(batch.filter(col("target") == name), "record_id"),
                    batch_id,
                )

    lines = decode_payloads(
        deduplicate_within_watermark(records, POSITION_COLUMNS)
    ).dropna(subset=["line"])
    routed = lines.withColumn("target", explode(array_distinct(router(col("line")))))
    no_sink_error = raise_error(
        concat(lit("a topic was picked that has no sink: "), "target")
    )
    target = (
        when(col("target").isin(*topics), col("target"))
        .otherwise(no_sink_error)
        .alias("target")
    )
    outgoing = routed.select(target, position_id().alias("record_id"), "line")
    return for_each_batch(outgoing, publish_batch, checkpoint)


def start_record_dedup(
    records: DataFrame, sink: Sink, checkpoint: str
) -> StreamingQuery:
    """Deduplicate by topic and record id with no time limit, writing the first record per key.

    Records without an id are keyed by position, so only their redeliveries are dropped.
    """
    dedup_keys = ["topic", "record_id", "own_position"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated = first_occurrences(
            batch, dedup_keys, ["arrived_at", "partition_id", "record_offset"]
        )
        sink.write(deduplicated.select(*records.columns), batch_id)

    fallback_key = when(
        col("record_id").isNull(), struct("partition_id", "record_offset")
    )
    keyed = records.withColumn("record_id", get_header(RECORD_ID_HEADER)).withColumn(
        "own_position", fallback_key
    )
    return for_each_batch(
        with_totals(keyed, dedup_keys), write_batch, checkpoint, "update"
    )
