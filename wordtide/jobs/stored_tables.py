"""Jobs that maintain stored tables from streams or numbered batch loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wordtide.functions.text import normalized_words, raw_words
from wordtide.functions.times import format_utc_hour, window_start
from wordtide.operators.records import POSITION_COLUMNS, payload_size, decode_payloads
from wordtide.operators.windows import roll_up_word_counts
from wordtide.operators.words import explode_words
from wordtide.session import get_parallelism
from wordtide.sinks.folder import ParquetSink
from wordtide.sinks.keyed_table import DELETED_COL, KeyedTable
from wordtide.sources.topics import RECORD_SCHEMA
from wordtide.streaming.runtime import cached, for_each_batch, write_stream
from wordtide.streaming.totals import first_occurrences, with_totals


class WordTotals:
    """Maintains each raw word's ``count`` across all topics and its ``last_seen`` arrival time."""

    def __init__(self, path: str):
        self.table = KeyedTable(
            path, "word string, count bigint, last_seen timestamp", ["word"]
        )

    def start(self, records: DataFrame, checkpoint: str) -> StreamingQuery:
        """Deduplicate records and merge their word counts into the table. Records may arrive out of order."""
        when_matched = {
            "count": col("stored.count") + col("count"),
            "last_seen": greatest("stored.last_seen", "last_seen"),
        }

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            lines = decode_payloads(
                first_occurrences(batch, POSITION_COLUMNS, ["arrived_at"])
            )
            by_word = explode_words(lines, raw_words, ["arrived_at"]).groupBy("word")
            changes = by_word.agg(
                count("*").alias("count"), F.max("arrived_at").alias("last_seen")
            )
            self.table.merge(changes, batch_id, when_matched)

        deliveries = with_totals(
            records.select(*POSITION_COLUMNS, "arrived_at", "payload"), POSITION_COLUMNS
        )
        return for_each_batch(deliveries, merge_batch, checkpoint, "update")


class LatestLines:
    """Maintains the latest line per topic and record key. A null payload (tombstone) deletes the row."""

    def __init__(self, path: str):
        schema = "topic string, key_hex string, line string, arrived_at timestamp"
        self.table = KeyedTable(path, schema, ["topic", "key_hex"])

    def start(self, records: DataFrame, checkpoint: str) -> StreamingQuery:
        """Apply records to the table as upserts and deletes. Records may arrive out of order."""
        return write_stream(self.changes(records), self.table, checkpoint, "update")

    @staticmethod
    def changes(records: DataFrame) -> DataFrame:
        """Return each batch's upserts and deletes. Tombstones stay in state, so stale records cannot undo them."""
        latest_record = F.max(
            struct("arrived_at", "partition_id", "record_offset", "payload")
        )
        latest = (
            records.filter(col("record_key").isNotNull())
            .groupBy("topic", F.hex("record_key").alias("key_hex"))
            .agg(latest_record.alias("newest"))
            .select("topic", "key_hex", "newest.*")
        )
        return (
            decode_payloads(latest)
            .withColumn(DELETED_COL, col("payload").isNull())
            .drop("payload")
        )


class CurrentWordTotals:
    """Maintains each normalized word's ``count`` over the latest line per key. Zero counts are deleted."""

    def __init__(self, path: str):
        self.table = KeyedTable(f"{path}/totals", "word string, count bigint", ["word"])
        self._latest = LatestLines(f"{path}/lines")

    def start(self, records: DataFrame, checkpoint: str) -> StreamingQuery:
        """Add each new line's word counts and retract the replaced line's. Records may arrive out of order."""
        lines_table = self._latest.table
        new_total = col("stored.count") + col("count")

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            # Spark cannot cache a batch that reports an output ordering. Coalesce clears it without a shuffle.
            with cached(batch.coalesce(get_parallelism(batch.sparkSession))) as changes:
                # Both tables are read at the version before this batch, so retries are idempotent.
                stored = lines_table.read(
                    changes.sparkSession, before=batch_id, for_keys_of=changes
                )
                old_lines = stored.select(
                    *lines_table.keys, col("line").alias("old_line")
                )
                joined = changes.join(old_lines, list(lines_table.keys), "left")
                signed_lines = joined.selectExpr(
                    "stack(2, line, 1, old_line, -1) AS (line, sign)"
                )
                by_word = explode_words(
                    signed_lines, normalized_words, ["sign"]
                ).groupBy("word")
                deltas = by_word.agg(F.sum("sign").alias("count")).filter(
                    col("count") != 0
                )
                when_matched = {"count": new_total, DELETED_COL: new_total == 0}
                self.table.merge(
                    deltas.withColumn(DELETED_COL, lit(False)), batch_id, when_matched
                )
                lines_table.write(changes, batch_id)

        return for_each_batch(
            self._latest.changes(records), merge_batch, checkpoint, "update"
        )


class TopicArchive:
    """Archives deduplicated raw records, partitioned by topic and UTC arrival hour."""

    def __init__(self, path: str):
        self._folder = ParquetSink(path, partition_by=["topic", "hour"])

    def start(self, records: DataFrame, checkpoint: str) -> StreamingQuery:
        """Append records whose position has not been archived yet."""
        hour = format_utc_hour(col("arrived_at"))

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            new_records = first_occurrences(
                batch, POSITION_COLUMNS, ["arrived_at"]
            ).withColumn("hour", hour)
            # Rebalance to avoid small files and split large partitions.
            self._folder.write(new_records.hint("rebalance", "topic", "hour"), batch_id)

        return for_each_batch(
            with_totals(records, POSITION_COLUMNS), write_batch, checkpoint, "update"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the archived records, including the ``hour`` column for partition pruning."""
        stored = self._folder.read(spark, f"{RECORD_SCHEMA}, hour string")
        # Partition paths do not distinguish an empty topic name from null.
        return stored.fillna("", ["topic"])

    def listing(self, spark: SparkSession) -> DataFrame:
        """Summarize record counts, payload bytes and offset ranges per topic, hour and partition."""
        hour_start = window_start(col("arrived_at"), 3600).alias("hour_start")
        return (
            self.read(spark)
            .groupBy("topic", hour_start, "partition_id")
            .agg(
                count("*").alias("records"),
                F.sum(zeroifnull(payload_size())).alias("payload_bytes"),
                F.min("record_offset").alias("first_offset"),
                F.max("record_offset").alias("last_offset"),
            )
        )


class WindowRollup:
    """Stores consistent word count rollups at several window sizes, partitioned by size."""

    def __init__(self, path: str, sizes: Sequence[int] = (1, 5, 60, 3600)):
        schema = "size_seconds int, window_start timestamp, word string, count bigint"
        keys = ["size_seconds", "window_start", "word"]
        self.table = KeyedTable(path, schema, keys, partition_by=["size_seconds"])
        self._sizes = sizes

    def rebuild(self, lines: DataFrame) -> None:
        """Overwrite the table with counts computed from ``arrived_at, line`` rows."""
        self.table.replace(roll_up_word_counts(lines, self._sizes))


class IncrementalCounts:
    """Maintains per-key counts through numbered incremental loads, without reprocessing old input."""

    def __init__(self, path: str, key_schema: str):
        schema = f"{key_schema}, count bigint, added bigint, load_no bigint"
        self._table = KeyedTable(path, schema, StructType.fromDDL(key_schema).names)

    def load(self, counts: DataFrame, load_no: int) -> None:
        """Add one ``count`` per key. Load numbers must increase; repeating a recent load is a no-op."""
        spark = counts.sparkSession
        applied_loads = self._table.versions(spark)
        if load_no in applied_loads:
            return
        if applied_loads and load_no < applied_loads[-1]:
            raise ValueError(f"load {load_no} cannot follow load {applied_loads[-1]}")
        updates = counts.withColumns({"added": col("count"), "load_no": lit(load_no)})
        self._table.merge(
            updates, load_no, {"count": col("stored.count") + col("count")}
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return each key's ``count``, with the amount ``added`` and the ``action`` taken by the last load."""
        last_load = max(self._table.versions(spark), default=0)
        added = when(col("load_no") == last_load, col("added")).otherwise(0)
        action = (
            when(added == 0, "unchanged")
            .when(added == col("count"), "inserted")
            .otherwise("updated")
        )
        stored = self._table.read(spark)
        return stored.select(
            *self._table.keys, "count", added.alias("added"), action.alias("action")
        )
