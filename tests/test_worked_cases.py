"""Check plans on small synthetic inputs against hand-computed results, independently of their SQL."""

import math

import pytest

from tests.helpers import timestamp_at, make_record, collect_sorted
from wordtide.plans import audits, counting, user_functions, vocabulary, windows
from wordtide.sources.capture import COLUMNS


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given tables as a capture and runs a plan on it."""

    def run_plan(plan, **tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, COLUMNS[name]).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return collect_sorted(plan(spark, str(tmp_path)))

    return run_plan


def socket_lines(*timed_lines):
    return [
        (line_id, 1, "host", 9, timestamp_at(second), line)
        for line_id, (second, line) in enumerate(timed_lines)
    ]


def text_files(*contents):
    return [
        (file_id, "folder", "name", timestamp_at(0), content)
        for file_id, content in enumerate(contents)
    ]


def test_consumer_lag_counts_records_not_offsets_from_latest_commit(run):
    records = [make_record(offset, b"", second=20 - offset) for offset in (1, 4, 4, 9)]
    commits = [
        (1, "rewound", "t", 0, 9, timestamp_at(0)),
        (2, "rewound", "t", 0, 4, timestamp_at(0)),
        (4, "removed", "t", 0, 1, timestamp_at(0)),
        (3, "removed", "t", 0, None, timestamp_at(1)),
        (5, "ahead", "t", 0, 10, timestamp_at(0)),
        (6, "ahead", "t", 7, 0, timestamp_at(0)),
    ]
    assert run(audits.consumer_lag, topic_records=records, offset_commits=commits) == [
        ("ahead", "t", 0, 10, 0, None),
        ("ahead", "t", 7, 0, 0, None),
        ("removed", "t", 0, None, None, None),
        ("rewound", "t", 0, 4, 2, timestamp_at(11)),
    ]


def test_offset_audit_detects_gaps_and_redeliveries(run):
    records = [make_record(offset, b"") for offset in (10, 3, 4, 4, 4, 6)]
    assert run(audits.partition_offset_audit, topic_records=records) == [
        ("t", 0, 4, 2, 3, 10, 2, 4, 3)
    ]


def test_output_audit_reports_only_invalid_running_counts(run):
    lines = [
        "a : 1",
        "(a,1)",
        "a: 3",
        "a : 5",
        "a : 02",
        "whole : 2",
        "whole : 1",
        " : 1",
        " : 1",
        None,
    ]
    printed_rows = [
        *((n, 7, "running", line) for n, line in enumerate(lines)),
        (99, 8, "window", "a : 9"),
    ]
    assert run(audits.running_output_audit, printed_lines=printed_rows) == [
        (7, "", 1, 0, 1, None),
        (7, "a", 5, 2, 1, 2),
    ]


def test_trending_words_require_ten_occurrences_and_triple_previous_minute(run):
    burst = make_record(1, b"tripled " * 12 + b"doubled " * 11 + b"few " * 9, second=60)
    records = [
        make_record(0, b"tripled doubled " * 4 + b"early " * 10, second=59),
        burst,
        burst,
        make_record(2, b"Doubled " * 10, second=180),
    ]
    expected = [
        (timestamp_at(60), "tripled", 12, 4),
        (timestamp_at(180), "doubled", 10, 0),
    ]
    assert run(windows.trending_words, topic_records=records) == expected


def test_top_words_break_ties_alphabetically(run):
    records = [
        make_record(0, b"f F e d c"),
        *[make_record(1, b"b a", second=4)] * 2,
        make_record(2, b"z", second=5),
    ]
    assert [
        row[1:] for row in run(windows.window_top_words, topic_records=records)
    ] == [
        (timestamp_at(0), 1, "f", 2),
        *(
            (timestamp_at(0), rank, word, 1)
            for rank, word in enumerate("abcd", start=2)
        ),
        (timestamp_at(5), 1, "z", 1),
    ]


def test_each_line_is_counted_in_three_sliding_windows(run):
    actual = run(
        windows.sliding_window_count,
        socket_lines=socket_lines((4.999999, "a"), (10, "a a")),
    )
    expected_counts = {-10: 1, -5: 1, 0: 3, 5: 2, 10: 2}
    assert actual == [
        (timestamp_at(start), timestamp_at(start + 15), "a", count)
        for start, count in expected_counts.items()
    ]


def test_keywords_use_tf_idf_over_files_with_words(run):
    assert run(
        vocabulary.file_keywords,
        text_files=text_files(b"the sea Sea", b"the sky", b"--", None),
    ) == [
        (0, 1, "sea", 2, pytest.approx(2 * math.log(2))),
        (0, 2, "the", 1, 0),
        (1, 1, "sky", 1, pytest.approx(math.log(2))),
        (1, 2, "the", 1, 0),
    ]


def test_lift_totals_include_rare_pair_cooccurrences(run):
    # The last line has nine co-occurrences. Its end words have three each and are too far apart to pair.
    lines = socket_lines(*[(0, "a b")] * 3, (0, "B a b"), (0, "a x y z b"))
    assert run(vocabulary.word_cooccurrence, socket_lines=lines) == [
        ("a", "b", 5, 2 * 14 * 5 / (8 * 8))
    ]


def test_vocabulary_growth_counts_only_new_words(run):
    records = [
        make_record(0, b"a b a"),
        make_record(1, None, second=5),
        make_record(2, b"b  A", second=10),
    ]
    expected = [("t", timestamp_at(0), 2, 2, 2), ("t", timestamp_at(10), 3, 2, 4)]
    assert run(vocabulary.vocabulary_growth, topic_records=records) == expected


def test_histogram_overlap_sums_min_relative_frequency_of_shared_words(run):
    records = [
        make_record(0, b"A a a b"),
        make_record(1, b"a b b new", second=5),
        make_record(2, b"new", second=10),
    ]
    actual = run(
        windows.histogram_drift_watch,
        text_files=text_files(b"a a", b"a b"),
        topic_records=records,
    )
    assert actual == [
        ("t", timestamp_at(0), 4, 0, 1),
        ("t", timestamp_at(5), 4, 1, 0.5),
        ("t", timestamp_at(10), 1, 1, 0),
    ]


def test_delays_are_floored_before_summing(run):
    event_times = [timestamp_at(0.0005), None, timestamp_at(-0.0025)]
    records = [
        ("t", 0, offset, b"\xab", b"xy", event_time, 0, [], timestamp_at(0))
        for offset, event_time in enumerate(event_times)
    ]
    actual = run(counting.stream_field_sums, topic_records=records * 2)
    assert [row[2:] for row in actual] == [
        (0, "AB", 2, -1),
        (1, "AB", 4, -1),
        (2, "AB", 6, 1),
    ]


def test_running_smoothing_continues_while_windowed_smoothing_resets(run):
    lines = socket_lines(
        (0, "x" * 10), (1, "\U0001f600" * 10), (2, None), (60, "x" * 40)
    )
    assert run(user_functions.left_to_right_reduce, socket_lines=lines) == [
        ("running", 0, 1, timestamp_at(0), 1, 10),
        ("running", 1, 1, timestamp_at(0), 2, 11),
        ("running", 3, 1, timestamp_at(60), 3, pytest.approx(13.9)),
        ("window", 1, 1, timestamp_at(0), 2, 11),
        ("window", 3, 1, timestamp_at(60), 1, 40),
    ]
