"""Consumer groups whose offsets are persisted independently of any process or checkpoint."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.operators.offsets import (
    PARTITION_KEYS,
    filter_from_offsets,
    resolve_starting_offsets,
)
from wordtide.operators.records import (
    deduplicate_records,
    position_id,
    decode_payloads,
    to_records,
)
from wordtide.sinks.base import Sink
from wordtide.sinks.keyed_table import KeyedTable
from wordtide.streaming.runtime import cached, for_each_batch


class ConsumerGroup:
    """Stores the ``next_offset`` of consumer group ``name`` for each partition of ``topic``."""

    def __init__(self, name: str, topic: str, path: str):
        self.name, self.topic = name, topic
        self._table = KeyedTable(
            path,
            "topic string, partition_id bigint, next_offset bigint",
            PARTITION_KEYS,
        )

    def is_stored(self, spark: SparkSession) -> bool:
        return bool(self._table.versions(spark))

    def positions(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark)

    def take_over(
        self, commits: DataFrame, as_of: datetime, log: DataFrame | None = None
    ) -> None:
        """Initialize offsets from the commits of the group's previous consumers. No-op if already stored."""
        if not self.is_stored(commits.sparkSession):
            self._table.replace(
                resolve_starting_offsets(commits, self.name, self.topic, as_of, log)
            )

    def start_relay(
        self, records: DataFrame, topic: Sink, checkpoint: str
    ) -> StreamingQuery:
        """Publish the text of each unread record, then commit the group's offsets.

        Records must arrive in offset order within each partition. The stored offsets determine what
        is unread, so a restart resumes from them even with a new checkpoint. Output records use their
        source position as the record id, so consumers can deduplicate after a crash between the two steps.
        """

        def relay_batch(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            with cached(
                deduplicate_records(
                    filter_from_offsets(batch, self.positions(spark)), "payload"
                )
            ) as unread:
                lines = decode_payloads(unread).withColumn("record_id", position_id())
                topic.write(to_records(lines, "record_id"), batch_id)
                next_offsets = unread.groupBy(*PARTITION_KEYS).agg(
                    (F.max("record_offset") + 1).alias("next_offset")
                )
                self._table.write(next_offsets, self._table.next_version(spark))

        return for_each_batch(records, relay_batch, checkpoint)
