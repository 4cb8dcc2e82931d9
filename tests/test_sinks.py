"""Tests for Parquet sinks and keyed tables: atomic and idempotent writes, upserts, deletes and snapshots."""

import random
import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.helpers import sort_rows, collect_sorted
from wordtide.sinks.console import PrintSink
from wordtide.sinks.folder import ParquetSink
from wordtide.sinks.keyed_table import KeyedTable
from wordtide.storage import materialize, get_shared_root
from wordtide.streaming.runtime import drain, for_each_batch


def make_stub_session(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_shared_root(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert collect_sorted(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_shared_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    session = make_stub_session("yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_shared_root(session) == "hdfs:///shared/wordtide"


def test_parquet_sink_writes_are_idempotent_and_atomic(spark, tmp_path):
    sink = ParquetSink(str(tmp_path / "out"))
    assert collect_sorted(sink.read(spark, "id long")) == []
    sink.write(spark.range(2), 0)
    sink.write(spark.range(2), 0)
    failing_df = spark.range(2, 6, numPartitions=4).filter(
        assert_true(col("id") < 5).isNull()
    )
    with pytest.raises(PySparkException):
        sink.write(failing_df, 1)
    assert collect_sorted(sink.read(spark, "id long")) == [(0,), (1,)]
    sink.write(spark.range(2, 3), 1)
    assert collect_sorted(sink.read(spark, "id long")) == [(0,), (1,), (2,)]


def test_parquet_sink_rejects_writes_from_different_checkpoint(inbox, tmp_path):
    source = inbox("id long")
    sink = ParquetSink(str(tmp_path / "out"))
    source.add((1,))
    drain(for_each_batch(source.stream, sink.write, str(tmp_path / "first")))
    with pytest.raises(
        PySparkException, match="not written from this query's checkpoint"
    ):
        drain(for_each_batch(source.stream, sink.write, str(tmp_path / "second")))


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        str(tmp_path), "key string, value bigint", ["key"], snapshot_every=3
    )
    rng, expected = random.Random(2), {}
    for version in range(5):
        previous_rows = sort_rows(expected.items())
        keys = rng.sample([None, "", "a", "b", "c", "d"], 4)
        changes = [(key, version, rng.random() < 0.3) for key in keys]
        table.write(
            spark.createDataFrame(changes, "key string, value long, deleted boolean"),
            version,
        )
        expected |= {key: value for key, value, _ in changes}
        expected = {
            key: value
            for key, value in expected.items()
            if (key, version, True) not in changes
        }
        assert collect_sorted(table.read(spark)) == sort_rows(expected.items())
    assert collect_sorted(table.read(spark, before=4)) == previous_rows
    assert table.versions(spark) == [3, 4]


def test_keyed_table_prunes_old_versions_and_stays_idempotent(spark, tmp_path):
    table = KeyedTable(
        str(tmp_path), "key string, value bigint", ["key"], snapshot_every=3
    )
    increment_df = spark.range(1).selectExpr("'a' AS key", "1L AS value")
    for version in range(8):
        for _ in range(2):
            table.merge(
                increment_df, version, {"value": col("stored.value") + col("value")}
            )
        assert len(list(tmp_path.glob("0*"))) <= 4
    assert collect_sorted(table.read(spark)) == [("a", 8)]


def test_keyed_table_prunes_only_versions_written_by_current_process(spark, tmp_path):
    KeyedTable(str(tmp_path / "elsewhere"), "id bigint", ["id"]).replace(spark.range(1))
    table = KeyedTable(
        str(shutil.copytree(tmp_path / "elsewhere", tmp_path / "found")),
        "id bigint",
        ["id"],
    )
    for _ in range(3):
        table.replace(spark.range(2))
    assert table.versions(spark) == [0, 2, 3]
    assert table.superseded_folders(spark) == [f"{table.path}/000000000000-snapshot"]


def test_printing_on_executors_does_not_collect_to_driver(spark, monkeypatch, capsys):
    lines_df = spark.range(3).selectExpr("string(id) AS line")
    monkeypatch.delattr(type(lines_df), "toLocalIterator")
    PrintSink(on_executors=True).write(lines_df)
    assert capsys.readouterr().out == ""


def test_merge_is_idempotent_per_version(spark, tmp_path):
    table = KeyedTable(str(tmp_path), "key string, value bigint", ["key"])
    updates_df = spark.createDataFrame([("a", 2), (None, 3)], "key string, value long")
    for version in (0, 1, 1):
        table.merge(updates_df, version, {"value": col("stored.value") + col("value")})
    assert collect_sorted(table.read(spark)) == [(None, 6), ("a", 4)]
