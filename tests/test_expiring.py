"""Tests for expiring counts on rare, hot and bursty keys, including shuffle behavior."""

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.helpers import (
    RecordingSink,
    timestamp_at,
    run_with_restarts,
    sort_rows,
    collect_sorted,
)
from wordtide.session import settings
from wordtide.streaming.expiring import ExpiringCount

WIDE_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


def test_mixed_frequency_counts_match_reference_across_restarts(
    spark, inbox, checkpoint
):
    rng = random.Random(7)
    rows = [(f"rare{rng.randrange(200)}", rng.randrange(600)) for _ in range(1500)]
    rows += [
        (None, second)
        for second in rng.choices(range(600), k=2000)
        if not 250 < second < 320
    ]
    rows += [("burst", second) for second in (190, 250, 311, 500) for _ in range(600)]
    rows += [("burst", second) for second in (189, 191, 371, 499)]
    rows.sort(key=lambda row: row[1])
    state, expected = {}, []
    for word, second in rows:
        last_seen, count = state.get(word, (second, 0))
        state[word] = second, (count + 1 if second - last_seen <= 60 else 1)
        expected.append((word, timestamp_at(second), state[word][1]))

    source = inbox("word string, arrived_at timestamp")
    sink = RecordingSink()
    counter = ExpiringCount(60)
    batches = (
        [(word, timestamp_at(second)) for word, second in rows if second // 200 == i]
        for i in range(3)
    )
    run_with_restarts(
        source, lambda: counter.start(source.stream, sink, checkpoint), *batches
    )
    assert sink.rows == sort_rows(expected)
    unexpired = [
        (word, timestamp_at(last), count)
        for word, (last, count) in state.items()
        if rows[-1][1] - last <= 60
    ]
    assert collect_sorted(
        counter.state_table(source.stream, checkpoint).read(spark)
    ) == sort_rows(unexpired)


def test_occurrences_are_shuffled_once(spark, capsys):
    df = spark.range(20_000).selectExpr(
        "string(id % 2 * id) word", "timestamp_millis(id) arrived_at"
    )
    with settings(spark, WIDE_SHUFFLE_CONF):
        ExpiringCount(idle_seconds=60).apply(df).explain()
    # Only one shuffle moves the occurrences. The others move per-block summaries.
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), 16\)", capsys.readouterr().out
    )
    assert [re.sub(r"#\w+", "", keys) for keys in shuffles] == [
        "word, _block",
        "word",
        "word, _block",
    ]


def test_hot_key_with_identical_timestamps_is_spread_across_partitions(spark):
    df = spark.range(400_000).selectExpr("'a' word", "timestamp_seconds(5) arrived_at")
    with settings(spark, WIDE_SHUFFLE_CONF):
        counts_df = ExpiringCount(idle_seconds=60).apply(df)
        partition_stats = collect_sorted(
            counts_df.groupBy(spark_partition_id()).agg(F.count("*"), F.sum("count"))
        )
    assert sum(total for _, _, total in partition_stats) == sum(range(400_001))
    assert max(size for _, size, _ in partition_stats) < 100_000
