"""Stored table correctness under duplicates, out-of-order records, reruns and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import timestamp_at, run_with_restarts, make_record, collect_sorted
from wordtide.functions.styles import CountStyle
from wordtide.jobs.file_count import export_counts
from wordtide.jobs.stored_tables import (
    CurrentWordTotals,
    LatestLines,
    IncrementalCounts,
    TopicArchive,
    WindowRollup,
    WordTotals,
)
from wordtide.jobs.word_index import WordIndex
from wordtide.sinks.keyed_table import KeyedTable
from wordtide.sources.topics import RECORD_SCHEMA
from wordtide.streaming.runtime import drain


def test_word_totals_deduplicate_records_across_batches(
    spark, inbox, tmp_path, checkpoint
):
    records = inbox(RECORD_SCHEMA)
    totals = WordTotals(str(tmp_path / "totals"))
    newer = make_record(1, b"a b a", second=9)
    older = make_record(0, b"a c", second=1)
    run_with_restarts(
        records,
        lambda: totals.start(records.stream, checkpoint),
        [newer],
        [newer, older],
    )
    assert collect_sorted(totals.table.read(spark)) == [
        ("a", 3, timestamp_at(9)),
        ("b", 1, timestamp_at(9)),
        ("c", 1, timestamp_at(1)),
    ]


def test_stale_record_does_not_overwrite_value_or_restore_deleted_key(
    spark, inbox, tmp_path, checkpoint
):
    records = inbox(RECORD_SCHEMA)
    latest = LatestLines(str(tmp_path / "latest"))
    run_with_restarts(
        records,
        lambda: latest.start(records.stream, checkpoint),
        [
            make_record(0, b"doomed", key=b"\x01", second=5),
            make_record(1, b"new", key=b"\xff", second=5),
        ],
        [make_record(2, None, key=b"\x01", second=6), make_record(3, b"no key")],
        [
            make_record(4, b"stale", key=b"\x01", second=1),
            make_record(5, b"old", key=b"\xff", second=1),
        ],
    )
    assert collect_sorted(latest.table.read(spark), "key_hex", "line") == [
        ("FF", "new")
    ]


def test_retractions_are_idempotent_on_batch_replay(
    spark, inbox, tmp_path, checkpoint, monkeypatch
):
    records = inbox(RECORD_SCHEMA)
    totals = CurrentWordTotals(str(tmp_path / "current"))
    original_write = KeyedTable.write

    def start_query():
        return totals.start(records.stream, checkpoint)

    def write_and_crash(table, rows, batch_id):
        original_write(table, rows, batch_id)
        raise OSError("made-up failure after the totals were stored")

    first_batch = [
        make_record(0, b"a b B", key=b"1", second=5),
        make_record(1, b"a c", key=b"2", second=5),
    ]
    run_with_restarts(records, start_query, first_batch)
    assert collect_sorted(totals.table.read(spark)) == [("a", 2), ("b", 2), ("c", 1)]
    records.add(
        make_record(2, b"b d", key=b"1", second=6),
        make_record(3, None, key=b"2", second=6),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(KeyedTable, "write", write_and_crash)
        drain(start_query())
    run_with_restarts(records, start_query, [*first_batch, make_record(4, b"no key")])
    assert collect_sorted(totals.table.read(spark)) == [("b", 1), ("d", 1)]


def test_archive_deduplicates_and_preserves_raw_records(
    spark, inbox, tmp_path, checkpoint
):
    records = inbox(RECORD_SCHEMA)
    archive = TopicArchive(str(tmp_path / "archive"))
    first = make_record(0, b"\xff", key=b"k", ids=[b"1", None], second=-1)
    second = make_record(1, None)
    run_with_restarts(
        records,
        lambda: archive.start(records.stream, checkpoint),
        [first],
        [second, first],
    )
    expected_df = spark.createDataFrame([first, second], RECORD_SCHEMA)
    assert collect_sorted(archive.read(spark), *expected_df.columns) == collect_sorted(
        expected_df
    )
    hour_partitions = sorted(
        path.name for path in (tmp_path / "archive").glob("*/topic=t/*")
    )
    assert hour_partitions == ["hour=2024-02-29T23", "hour=2024-03-01T00"]


def test_incremental_load_is_idempotent(spark, tmp_path):
    table = IncrementalCounts(str(tmp_path), "word string")
    loads = {1: [("a", 2), ("b", 1)], 3: [("a", 5), ("c", 4)]}
    for load_no in (1, 3, 3, 1):
        table.load(spark.createDataFrame(loads[load_no], ["word", "count"]), load_no)
    expected = [
        ("a", 7, 5, "updated"),
        ("b", 1, 0, "unchanged"),
        ("c", 4, 4, "inserted"),
    ]
    assert collect_sorted(table.read(spark)) == expected
    with pytest.raises(ValueError, match="cannot follow"):
        table.load(spark.createDataFrame(loads[1], ["word", "count"]), 2)


def test_rollup_rebuild_overwrites_existing_data(spark, tmp_path):
    rollup = WindowRollup(str(tmp_path), sizes=(1, 5))
    for word in ("old", "new"):
        lines_df = spark.createDataFrame(
            [(timestamp_at(0), word), (timestamp_at(4), word)], ["arrived_at", "line"]
        )
        rollup.rebuild(lines_df)
    expected = [
        (1, timestamp_at(0), "new", 1),
        (1, timestamp_at(4), "new", 1),
        (5, timestamp_at(0), "new", 2),
    ]
    assert collect_sorted(rollup.table.read(spark)) == expected
    with pytest.raises(ValueError, match="divide"):
        WindowRollup(str(tmp_path), sizes=(2, 5)).rebuild(lines_df)


def test_index_lookup_prunes_to_one_bucket(spark, tmp_path, capsys):
    index = WordIndex(str(tmp_path / "index"))
    index.build(
        spark.createDataFrame(
            [(1, "To be\nor not to be"), (2, "be")], ["file_id", "line"]
        )
    )
    result_df = index.find(spark, "be")
    assert collect_sorted(result_df) == [("be", 1, 2, [1, 5], 2), ("be", 2, 1, [0], 2)]
    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(bucket" in plan
    assert "EqualTo(word,be)" in plan


def test_export_counts_to_single_file(spark, tmp_path):
    counts_df = spark.createDataFrame([("é", 2), ("", 1), ("%s", 3)], ["word", "count"])
    export_counts(
        counts_df, CountStyle.COMPACT, str(tmp_path / "out"), single_file=True
    )
    (path,) = (tmp_path / "out").glob("part-*")
    assert sorted(path.read_text("utf-8").splitlines()) == ["%s: 3", ": 1", "é: 2"]
