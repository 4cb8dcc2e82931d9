"""Tests for running aggregates and reductions on batch DataFrames, including key skew handling."""

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, timestamp_micros

from tests.helpers import sort_rows, collect_sorted
from wordtide.functions.text import raw_words
from wordtide.operators import lookup, ranges
from wordtide.operators.blocks import BLOCK_COL, range_block_id, with_range_block_id
from wordtide.operators.lookup import join_lookup
from wordtide.operators.reducing import reduce_by_key, running_reduce
from wordtide.operators.running import (
    running_aggregate,
    running_sum,
    running_word_count,
)
from wordtide.session import settings
from wordtide.streaming import count_windows
from wordtide.streaming.expiring import ExpiringCount
from wordtide.streaming.reducing import RunningAggregate

WIDE_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


def generate_skewed_rows(count):
    rng = random.Random(5)
    return [
        (rng.choice(["hot", "hot", "", None, f"k{position}"]), position)
        for position in range(count)
    ]


def max_partition_fraction(df, column):
    partitions = (
        df.groupBy(spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max(column))
        .collect()
    )
    return max(partition.rows for partition in partitions) / sum(
        partition.rows for partition in partitions
    )


def test_running_sum_with_null_keys_and_negative_weights(spark):
    rows = [
        (key, position, position % 7 - 3) for key, position in generate_skewed_rows(500)
    ]
    totals, expected = Counter(), []
    for key, position, weight in rows:
        totals[key] += weight
        expected.append((key, position, weight, totals[key]))
    df = spark.createDataFrame(rows[::-1], "key string, place long, weight long")
    assert collect_sorted(
        running_sum(df, ["key"], ["place"], col("weight"))
    ) == sort_rows(expected)


def test_running_sum_with_empty_input(spark):
    assert collect_sorted(running_sum(spark.range(0), [], ["id"], lit(1))) == []


def test_running_sum_spreads_hot_key_across_partitions(spark):
    with settings(spark, WIDE_SHUFFLE_CONF):
        hot_key_df = spark.range(50_000).withColumn("key", lit("hot"))
        totals_df = running_sum(hot_key_df, ["key"], ["id"], lit(1))
        assert totals_df.where(col("total") != col("id") + 1).isEmpty()
        assert max_partition_fraction(totals_df, "total") < 0.25


def test_running_word_count_spreads_hot_key_across_partitions(spark):
    with settings(spark, WIDE_SHUFFLE_CONF):
        counts_df = running_word_count(
            spark.range(10_000).withColumn("line", lit("a a a")), raw_words, ["id"]
        )
        assert counts_df.where(col("count") != 3 * col("id") + col("pos") + 1).isEmpty()
        assert max_partition_fraction(counts_df, "count") < 0.1


def test_running_word_count_shuffles_lines_once_and_never_occurrences(spark, capsys):
    with settings(spark, WIDE_SHUFFLE_CONF):
        running_word_count(
            spark.range(99).selectExpr("id", "string(id) line"), raw_words, ["id"]
        ).explain()
    # Only one shuffle moves the input lines. The others repartition per-block vocabularies by word.
    shuffles = re.findall(r"Exchange (\w+)\((\w+)", capsys.readouterr().out)
    assert [key for _, key in shuffles] == [
        "direct_shuffle_partition_id",
        "word",
        "word",
    ]


def make_hot_key_events(spark):
    return spark.range(40_000).select(
        lit("a").alias("word"), expr("timestamp_micros(200 * id) arrived_at")
    )


def test_expiring_count_spreads_hot_key_across_partitions(spark):
    with settings(spark, WIDE_SHUFFLE_CONF):
        counts_df = ExpiringCount(idle_seconds=60).apply(make_hot_key_events(spark))
        assert counts_df.where("count != unix_micros(arrived_at) / 200 + 1").isEmpty()
        assert max_partition_fraction(counts_df, "count") < 0.25


def test_count_windows_spread_hot_key_across_partitions(spark, monkeypatch):
    captured_dfs = []

    def spy_running_aggregate(*args):
        captured_dfs.append(running_aggregate(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(count_windows, "running_aggregate", spy_running_aggregate)
    with settings(spark, WIDE_SHUFFLE_CONF):
        assert (
            count_windows.CountWindows(size=100)
            .apply(make_hot_key_events(spark))
            .count()
            == 400
        )
        assert max_partition_fraction(*captured_dfs, "total") < 0.25


def test_native_running_aggregate_splits_hot_key_without_python_udfs(spark, capsys):
    with settings(spark, WIDE_SHUFFLE_CONF):
        df = spark.range(50_000).selectExpr(
            "'hot' AS key", "id", "id - id % 7 * 2 AS peak"
        )
        running_max_df = RunningAggregate(["key"], ["id"], {"peak": F.max}).apply(df)
        assert running_max_df.where("peak != id - id % 7").isEmpty()
        assert max_partition_fraction(running_max_df, "peak") < 0.25
        running_max_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_blocks_stay_balanced_with_ties_in_leading_sort_column(spark):
    df = spark.range(20_000).withColumn(
        "time", timestamp_micros((col("id") > 19_990).cast("long"))
    )
    blocks = [
        block
        for _, block in collect_sorted(
            df.select("id", range_block_id(df, ["time", "id"], 8))
        )
    ]
    assert blocks == sorted(blocks)
    assert max(Counter(blocks).values()) < 2 * 20_000 / 8


def test_codegen_search_assigns_same_block_ids(spark, capsys):
    df = spark.range(5000).selectExpr("timestamp_micros(nullif(id % 3, 0)) at", "id")
    order_by = ["at", "id"]
    blocks_df = with_range_block_id(df, order_by, df, 5000)
    assert collect_sorted(blocks_df, "id", BLOCK_COL) == collect_sorted(
        df.select("id", range_block_id(df, order_by))
    )
    blocks_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("run_length", "max_spans"), [(ranges.RUN_LENGTH, ranges.MAX_SPANS), (3, 4)]
)
def test_explode_range_emits_each_value_once(spark, monkeypatch, run_length, max_spans):
    monkeypatch.setattr(ranges, "RUN_LENGTH", run_length)
    monkeypatch.setattr(ranges, "MAX_SPANS", max_spans)
    bounds = [(1, 1), (5, 4), (-7, 20), (0, 11), (1, 20_000), (2**63 - 3, 2**63 - 1)]
    df = spark.createDataFrame([*bounds, (None, 3)], "first long, last long")
    expected = [
        (first, last, number)
        for first, last in bounds
        for number in range(first, last + 1)
    ]
    assert collect_sorted(
        ranges.explode_range(df, col("first"), col("last"), "number")
    ) == sorted(expected)


def test_explode_range_spreads_large_range_across_partitions(spark):
    with settings(spark, WIDE_SHUFFLE_CONF):
        exploded_df = ranges.explode_range(
            spark.range(1), lit(1), lit(2_000_000), "number"
        )
        assert max_partition_fraction(exploded_df, "number") < 0.15


def test_non_broadcast_lookup_join_splits_hot_key(spark):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, skew_join_conf):
        df = spark.range(100_000, numPartitions=16).selectExpr(
            "id", "id % 2 * (id % 100) AS key"
        )
        joined_df = join_lookup(
            df, spark.range(100).selectExpr("id AS key", "-id AS value"), ["key"]
        )
        assert joined_df.where(col("value") == -col("key")).count() == 100_000
        assert max_partition_fraction(joined_df.distinct(), "id") < 0.2


@pytest.mark.parametrize(("limit", "passed"), [(3, [None, 1]), (2, [None, 1, 2])])
def test_key_prefilter_applies_only_within_broadcast_limit(
    spark, monkeypatch, limit, passed
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", limit)
    prefilter = lookup.build_key_prefilter(
        spark.createDataFrame([(1,), (1,), (None,)], "key int"), ["key"]
    )
    df = spark.createDataFrame([(1,), (2,), (None,)], "key long")
    assert collect_sorted(prefilter(df)) == [(key,) for key in passed]


@pytest.mark.parametrize("partitions", ["2", "5"])
def test_non_associative_reducer_is_applied_left_to_right(spark, partitions):
    def smooth(acc, value):
        return 0.9 * acc + 0.1 * value

    df = spark.range(1, 41).selectExpr("'k' AS key", "id", "double(id) AS value")
    expected = [(value,) for value in accumulate(range(1, 41), smooth)]
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert (
            collect_sorted(running_reduce(df, ["key"], ["id"], smooth), "value")
            == expected
        )
        assert (
            collect_sorted(reduce_by_key(df, ["key"], ["id"], smooth), "value")
            == expected[-1:]
        )


@pytest.mark.parametrize("associative", [False, True])
def test_python_reducers_preserve_order_across_arrow_batches(spark, associative):
    rows = [
        (key, position, chr(ord("a") + position % 26))
        for key, position in generate_skewed_rows(200)
    ]
    text_by_key, expected = defaultdict(str), []
    for key, position, letter in rows:
        text_by_key[key] += letter
        expected.append((key, position, text_by_key[key]))
    df = spark.createDataFrame(rows[::-1], "key string, place long, value string")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        args = df, ["key"], ["place"], str.__add__
        assert collect_sorted(
            running_reduce(*args, associative=associative)
        ) == sort_rows(expected)
        assert collect_sorted(
            reduce_by_key(*args, associative=associative)
        ) == sort_rows(text_by_key.items())
