"""Test mixing targets against a reference allocation and schedules against weighted fair queuing."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from tests.helpers import collect_sorted, read_capture_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    split_on_whitespace,
)
from wordtide.llm import plans
from wordtide.llm.mixing import compute_document_sizes, mix_sources
from wordtide.llm.recipe import build_weighted_mix
from wordtide.session import settings


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    capped, budget = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped = [name for name in names if name not in capped]
        shares = {
            name: (budget - sum(capped.values()))
            * weights[name]
            / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 2 * sizes[name] for name in uncapped if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def source_sizes(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    return sizes


def test_plan_meets_targets_regardless_of_shuffle_partitions(spark, medium_capture):
    rows = [
        (row.doc_id, row.text, row.source)
        for row in read_capture_rows(medium_capture, "documents")
    ]
    sizes = source_sizes(rows)
    sampled_sizes = Counter()
    targets = reference_targets(sizes)
    report = collect_sorted(plans.source_mix(spark, medium_capture))
    for (doc_id, text, source), row in zip(sorted(rows), report, strict=True):
        assert row[:4] == (
            doc_id,
            len(split_on_whitespace(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row[4] in (0, row[1], 2 * row[1])
        sampled_sizes[source] += row[4]
    max_doc_size = max(row[1] for row in report)
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_size
        for source, target in targets.items()
    )
    assert 0 <= 1.5 * sizes.total() - sampled_sizes.total() < max_doc_size
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert collect_sorted(plans.source_mix(spark, medium_capture)) == report


def test_schedule_interleaves_sources_by_finish_time(spark):
    rng = random.Random(4)
    sources = ["hot", "hot", "hot", None, "muted", "unlisted"]
    rows = [(n, "w " * rng.randint(1, 9), rng.choice(sources)) for n in range(900)]
    weights_df = spark.createDataFrame(
        [("hot", 3.0), (None, 1.0), ("muted", 0.0), ("absent", 9.0)],
        ["source", "weight"],
    )
    mix = mix_sources(
        compute_document_sizes(documents(spark, rows)),
        weights_df,
        budget=4000,
        max_epochs=3,
    )
    assert collect_sorted(mix.targets, "source", "target") == [
        (None, 1000),
        ("hot", 3000),
        ("muted", 0),
        ("unlisted", 0),
    ]

    schedule = collect_sorted(
        mix.schedule, "position", "finish", "source", "size", "epoch"
    )
    assert [row[0] for row in schedule] == [
        0,
        *accumulate(row[3] for row in schedule[:-1]),
    ]
    assert [row[1] for row in schedule] == sorted(row[1] for row in schedule)
    scheduled_sizes = Counter()
    sizes = source_sizes(rows)
    for _, finish_time, source, size, epoch in schedule:
        assert epoch == scheduled_sizes[source] // sizes[source]
        scheduled_sizes[source] += size
        assert finish_time == pytest.approx(
            scheduled_sizes[source] / {"hot": 3000, None: 1000}[source]
        )
        assert abs(scheduled_sizes["hot"] / 3 - scheduled_sizes[None]) <= 9
    assert 4000 - 9 < scheduled_sizes.total() <= 4000
    sampled_rows = mix.take(documents(spark, rows), in_order=True).collect()
    assert [
        (row.source, len(split_on_whitespace(row.text))) for row in sampled_rows
    ] == [row[2:4] for row in schedule]


def test_edge_case_rows_are_repeated_according_to_usage_counts(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (40, "", "silent")])
    )
    mix = build_weighted_mix(docs_df)
    targets = reference_targets(source_sizes({*EDGE_CASE_ROWS, (40, "", "silent")}))
    assert dict(collect_sorted(mix.targets, "source", "target")) == pytest.approx(
        targets
    )
    usage = collect_sorted(mix.usage(), "doc_id", "source", "copies")
    assert len(usage) == len(set(EDGE_CASE_ROWS)) + 1
    sampled_df = mix.take(docs_df)
    assert sampled_df.dtypes == docs_df.dtypes
    assert collect_sorted(sampled_df, "doc_id", "source") == [
        row[:2] for row in usage for _ in range(row[2])
    ]


def test_oversized_budget_is_capped_at_max_epochs(spark):
    sizes_df = compute_document_sizes(
        documents(spark, [(1, "a b", "x"), (2, "c", "y")])
    )
    mix = mix_sources(
        sizes_df,
        sizes_df.select("source", lit(1).alias("weight")),
        budget=100,
        max_epochs=2,
    )
    assert collect_sorted(mix.usage(), "doc_id", "target", "taken") == [
        (1, 4, 4),
        (2, 2, 2),
    ]


def test_empty_input(spark):
    assert collect_sorted(build_weighted_mix(documents(spark, [])).usage()) == []
