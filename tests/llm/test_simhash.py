"""Test SimHash fingerprints, pivot matching and connected components against brute-force references."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    format_string,
    sort_array,
)
from xxhash import xxh64_intdigest

from tests.helpers import sort_rows, collect_sorted, read_capture_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    reference_components,
    generate_prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from wordtide.llm import plans
from wordtide.llm.components import connected_components
from wordtide.llm.simhash import (
    PivotTable,
    drop_near_duplicates,
    fingerprint_components,
    find_near_duplicate_groups,
)
from wordtide.session import settings

MULTI_TASK_CONF = {
    "spark.sql.shuffle.partitions": "6",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
}


def reference_simhash(text):
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=3):
    bits = np.array(fingerprints, np.uint64)
    return reference_components(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)


def reference_report(rows):
    fingerprints = [reference_simhash(text) for _, text, *_ in rows]
    groups = reference_groups(fingerprints)
    min_doc_ids = {}
    for (doc_id, *_), group in zip(rows, groups):
        if doc_id is not None:
            min_doc_ids[group] = min(doc_id, min_doc_ids.get(group, doc_id))
    return sort_rows(
        (row[0], f"{bits:016x}", min_doc_ids.get(group))
        for row, bits, group in zip(rows, fingerprints, groups)
    )


def test_plan_matches_brute_force(spark, medium_capture):
    rows = [
        (row.doc_id, row.text) for row in read_capture_rows(medium_capture, "documents")
    ]
    assert collect_sorted(
        plans.simhash_near_dedup(spark, medium_capture)
    ) == reference_report(rows)


def test_edge_case_rows_match_brute_force(spark):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert collect_sorted(
        groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))
    ) == reference_report(EDGE_CASE_ROWS)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_prose(1, 3000)
    docs_df = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (21, text), (20, text.upper() + " and more")]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        8,
        8,
        20,
        2**63 - 1,
    ]


def test_deduplication_shuffles_full_rows_once(spark, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_near_duplicates(documents(spark, [(1, "a")])).explain()
    # The other exchange shuffles only the keys of the retained rows.
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_input(spark):
    assert collect_sorted(find_near_duplicate_groups(documents(spark, []))) == []


@pytest.mark.parametrize(("max_distance", "tile_rows"), [(3, 32), (5, 1024)])
def test_components_match_brute_force_for_chains_and_dense_cells(
    spark, max_distance, tile_rows
):
    rng = random.Random(3)

    def flip_random_bits(bits, count, width=64):
        return bits ^ sum(1 << bit for bit in rng.sample(range(width), count))

    fingerprints = {
        flip_random_bits(2**63 + 5, rng.randint(0, 9), width=22) for _ in range(700)
    }
    for _ in range(60):
        bits = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(
                bits := flip_random_bits(bits, max_distance + rng.choice([0, 0, 1]))
            )
    unsigned = np.array(sorted(fingerprints), np.uint64)
    signed = unsigned.view(np.int64)
    groups = reference_groups(unsigned, max_distance)
    expected = [
        sorted(signed[groups == group].tolist())
        for group in np.flatnonzero(np.bincount(groups) > 1)
    ]

    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in signed.tolist() * 2], "fingerprint long"
    )
    with settings(spark, MULTI_TASK_CONF):
        by_component = fingerprint_components(
            fingerprints_df, max_distance, tile_rows
        ).groupBy("component")
        members = collect_sorted(
            by_component.agg(sort_array(collect_list("fingerprint")).alias("members")),
            "members",
        )
    assert [group for (group,) in members] == sorted(expected)


def test_pivots_lower_bound_hamming_distance_and_prune_dissimilar_pairs():
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 200, np.uint64)
    distances = PivotTable(3).distances(fingerprints)
    lower_bounds = np.abs(distances[:, None] - distances).max(axis=2)
    assert (
        lower_bounds <= np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    ).all()
    assert np.mean(lower_bounds > 3) > 0.98


@pytest.mark.parametrize(
    "last_step_rows", [0, 10_000], ids=["contracted to the end", "finished at once"]
)
def test_long_chain_across_partitions_forms_one_component(spark, last_step_rows):
    roots_df = spark.range(3000).filter("id != 1499").select(col("id").alias("root"))
    edges_df = roots_df.select(
        "root", explode(array("root", col("root") + 1)).alias("node")
    )
    with settings(spark, MULTI_TASK_CONF):
        by_component = connected_components(edges_df, last_step_rows).groupBy(
            "component"
        )
        actual = collect_sorted(
            by_component.agg(F.min("node"), F.max("node"), F.count("*")).drop(
                "component"
            )
        )
    assert actual == [(0, 1499, 1500), (1500, 3000, 1501)]
