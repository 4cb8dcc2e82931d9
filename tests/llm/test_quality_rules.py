"""Test quality metrics, stored rule failure bitmasks, policies and ablations."""

import pytest
from pyspark.errors import PySparkException

from tests.comparison import assert_matches_sql
from tests.helpers import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from wordtide.llm import plans
from wordtide.llm import quality_rules as rules
from wordtide.llm.__main__ import main

TEXTS = [
    (1, generate_prose(1, 40)),
    (2, "too short"),
    (3, generate_prose(3, 20).upper()),
    (4, "TOO LOUD"),
    (5, "spam " * 30),
]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return rules.write_rule_results(
        documents(spark, TEXTS), str(tmp_path_factory.mktemp("rules") / "ledger")
    )


def test_plan_matches_reference_sql(spark, medium_capture):
    report_df = plans.quality_rule_ledger(spark, medium_capture)
    assert_matches_sql(report_df, plans.QUALITY_RULE_LEDGER_SQL, medium_capture)


def test_plan_matches_reference_sql_on_edge_case_rows(spark, tmp_path):
    rows = [(doc_id, text) for doc_id, (_, text, _) in enumerate(EDGE_CASE_ROWS)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_sql(
        plans.quality_rule_ledger(spark, str(tmp_path)),
        plans.QUALITY_RULE_LEDGER_SQL,
        str(tmp_path),
    )


def test_cli_writes_report_to_parquet(spark, small_capture, tmp_path):
    main(
        [
            "quality_rule_ledger",
            "--data",
            small_capture,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert_matches_sql(report_df, plans.QUALITY_RULE_LEDGER_SQL, small_capture)


def test_metrics_match_hand_computed_values(spark):
    texts = [
        (1, "a b c d e x a b c d e"),
        (2, "z z z z z z"),
        (3, "é#\n \né#\n \né# \né#"),
        (4, None),
    ]
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words n_stutters".split()
    assert collect_sorted(rules.evaluate_rules(documents(spark, texts)), *columns) == [
        (1, 11, 11, 0, 0, 10, 0),
        (2, 6, 6, 0, 0, 6, 5),
        (3, 4, 8, 4, 2, 0, 3),
        (4, 0, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_returns_one_result_per_input_row(spark, rows):
    docs_df = documents(spark, rows)
    result_df = rules.apply_policy(
        rules.evaluate_rules(with_conflicting_columns(docs_df))
    )
    assert collect_sorted(result_df, "doc_id") == collect_sorted(docs_df, "doc_id")


def test_policies_read_only_stored_rule_results(ledger):
    assert collect_sorted(
        rules.apply_policy(ledger), "doc_id", "kept", "failed_rules"
    ) == [
        (1, True, []),
        (2, False, ["too_short"]),
        (3, False, ["shouting"]),
        (4, False, ["too_short", "shouting"]),
        (5, False, ["repeated_passages", "stuttering"]),
    ]
    comparison_df = rules.compare_policies(
        ledger, rules.BASE_POLICY, rules.PROSE_POLICY
    )
    assert collect_sorted(comparison_df) == [
        (False, False, 3, 34),
        (True, False, 1, 20),
        (True, True, 1, 40),
    ]


def test_ablation_matches_policy_without_the_rule(ledger):
    ablations = {row.rule: row for row in rules.compute_ablations(ledger).collect()}
    for rule in rules.RULES:
        ablated_policy = rules.Policy(
            "trial", tuple(other for other in rules.RULES if other != rule)
        )
        assert (
            ablations[rule.name].rescued_documents
            == ledger.filter(ablated_policy.keeps()).count() - 1
        )
    assert (
        ablations["shouting"].failed_documents,
        ablations["shouting"].rescued_words,
    ) == (2, 20)
    assert (
        ablations["stuttering"].implied_bits
        == 1 << rules.REPEATED_ADJACENT_WORDS.bit | 1 << rules.REPEATED_PASSAGES.bit
    )


def test_policy_with_unevaluated_rule_raises(ledger):
    new_policy = rules.Policy(
        "prose-2", (rules.Rule("too_long", 40, "n_words > 100000"),)
    )
    with pytest.raises(PySparkException, match="lacks a rule"):
        rules.apply_policy(ledger, new_policy).collect()


def test_rules_cannot_share_a_bit(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        rules.evaluate_rules(
            documents(spark, []), [rules.TOO_SHORT, rules.Rule("other", 0, "true")]
        )
