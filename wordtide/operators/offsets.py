"""Consumer group offsets, consumer lag and offset gap audits."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    max_by,
    raise_error,
    struct,
    when,
    zeroifnull,
)

from wordtide.operators.blocks import BLOCK_COL, range_block_id
from wordtide.operators.lookup import join_lookup
from wordtide.operators.records import POSITION_COLUMNS, deduplicate_records
from wordtide.operators.running import running_aggregate

PARTITION_KEYS = ("topic", "partition_id")
# The Kafka source's sentinel for the latest offset, just after the last record.
LOG_END = -1


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per group and partition, even after a rewind."""
    latest_offset = max_by("next_offset", struct("committed_at", "commit_id"))
    return commits.groupBy("group_name", *PARTITION_KEYS).agg(
        latest_offset.alias("next_offset")
    )


def get_unread_records(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Return records at or after a group's committed offset, which defaults to the log end."""
    offsets = get_latest_commits(commits.filter(col("group_name") == group))
    joined = join_lookup(
        records, offsets.dropna(subset=["next_offset"]), PARTITION_KEYS
    )
    return joined.filter(col("record_offset") >= col("next_offset")).select(
        *records.columns
    )


def resolve_starting_offsets(
    commits: DataFrame,
    group: str,
    topic: str,
    as_of: datetime,
    log: DataFrame | None = None,
) -> DataFrame:
    """Return each partition's ``next_offset`` for a job taking over a consumer group at ``as_of``.

    Uses the group's last commit before ``as_of``, falling back to the end offset of the records in
    ``log`` at that time. Partitions with neither are omitted.
    """
    in_topic = col("topic") == topic
    prior_commits = commits.filter(
        in_topic & (col("group_name") == group) & (col("committed_at") < as_of)
    )
    committed = get_latest_commits(prior_commits).drop("group_name").dropna()
    if log is None:
        return committed
    grouped = log.filter(in_topic & (col("arrived_at") < as_of)).groupBy(
        *PARTITION_KEYS
    )
    joined = committed.join(
        grouped.agg((F.max("record_offset") + 1).alias("log_end")),
        list(PARTITION_KEYS),
        "full",
    )
    return joined.select(
        *PARTITION_KEYS, coalesce("next_offset", "log_end").alias("next_offset")
    ).dropna()


def filter_from_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep records at or after their partition's ``next_offset``, or all of them if it has none."""
    offset = coalesce(
        "record_offset", raise_error("records without offsets have no place in a group")
    )
    joined = records.join(offsets, list(PARTITION_KEYS), "left")
    return joined.filter(offset >= coalesce("next_offset", offset)).select(
        *records.columns
    )


def starting_offsets(offsets: DataFrame, topic: str, partitions: int) -> str:
    """Build the JSON for ``KafkaTopic.starting_offsets``. Missing partitions start at the log end."""
    topic_offsets = offsets.filter(
        (col("topic") == topic) & col("partition_id").between(0, partitions - 1)
    )
    by_partition = dict(topic_offsets.select("partition_id", "next_offset").collect())
    return json.dumps(
        {
            topic: {
                partition: by_partition.get(partition, LOG_END)
                for partition in range(partitions)
            }
        }
    )


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the unread count (``waiting``) and oldest unread arrival time per group and partition.

    Records and committed offsets are scanned together in descending offset order, so the running
    aggregate at each commit is its lag. Records are processed once, however many groups read them.
    """
    keys = list(PARTITION_KEYS)
    order_by = ["_from_end", "_is_position"]

    def with_sort_keys(df: DataFrame, offset_col: str, is_position: bool) -> DataFrame:
        return df.withColumns(
            {"_from_end": bitwise_not(offset_col), "_is_position": lit(is_position)}
        )

    record_rows = with_sort_keys(
        deduplicate_records(records, "arrived_at"), "record_offset", False
    ).select(
        *keys,
        *order_by,
        lit(1).alias("waiting"),
        col("arrived_at").alias("oldest_waiting_at"),
    )
    commit_rows = with_sort_keys(get_latest_commits(commits), "next_offset", True)
    block_id = range_block_id(
        with_sort_keys(records, "record_offset", False), [*keys, "_from_end"]
    )
    combined = record_rows.unionByName(commit_rows, allowMissingColumns=True)
    lag = running_aggregate(
        combined,
        keys,
        order_by,
        {"waiting": F.sum, "oldest_waiting_at": F.min},
        block_id,
    )
    unread_count = when(col("next_offset").isNotNull(), zeroifnull("waiting"))
    return lag.filter("_is_position").select(
        "group_name",
        *keys,
        "next_offset",
        unread_count.alias("waiting"),
        "oldest_waiting_at",
    )


def audit_offsets(deliveries: DataFrame) -> DataFrame:
    """Summarize record counts, redeliveries and offset gaps per partition."""
    offsets = (
        deliveries.groupBy(*POSITION_COLUMNS)
        .count()
        .select(
            *PARTITION_KEYS,
            range_block_id(deliveries, POSITION_COLUMNS).alias(BLOCK_COL),
            lit(1).alias("records"),
            (col("count") - 1).alias("redelivered"),
            col("record_offset").alias("first_offset"),
            col("record_offset").alias("last_offset"),
            *(lit(0).alias(name) for name in ("gaps", "missing", "longest_gap")),
        )
    )
    return _merge_offset_ranges(
        _merge_offset_ranges(offsets, *PARTITION_KEYS, BLOCK_COL), *PARTITION_KEYS
    )


def _merge_offset_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge offset range summaries into one row per key, including the gaps between ranges."""
    previous_end = F.lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    with_gaps = ranges.withColumn(
        "gap", zeroifnull(col("first_offset") - previous_end - 1)
    )
    return with_gaps.groupBy(*keys).agg(
        F.sum("records").alias("records"),
        F.sum("redelivered").alias("redelivered"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.sum("gaps") + count_if(col("gap") > 0)).alias("gaps"),
        F.sum(col("missing") + col("gap")).alias("missing"),
        F.max(greatest("longest_gap", "gap")).alias("longest_gap"),
    )
