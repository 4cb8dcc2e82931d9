"""Rule-based quality filtering using stored failure bitmasks.

Scanning the texts is expensive, so it is done once. Every rule is evaluated, and each document's
metrics and failure bitmask are stored in a small table of rule results (the *ledger*). A *policy*
is a versioned set of rules. Applying a policy, comparing two, or running a rule ablation then needs
only bitwise operations on that table.
"""

import string
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_and,
    bit_count,
    bit_get,
    col,
    count,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from wordtide.llm.tasks import map_texts
from wordtide.llm.words import WHITESPACE_BYTES, to_utf8_bytes

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5

# Words are delimited by ASCII whitespace, and lines by line feeds.
MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_repeat_words": "words inside a window of WINDOW_WORDS words that occurs twice or more",
    "n_stutters": "words that equal the word before them",
    "n_upper": "letters A-Z",
    "n_lower": "letters a-z",
}


@dataclass(frozen=True)
class Rule:
    """A quality check with its own ``bit`` in the bitmask. ``fails`` is a SQL predicate on the metrics."""

    name: str
    bit: int
    fails: str


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return _rule_bitmask(self.rules)

    def failures(self) -> Column:
        """Return a row's failure bitmask for this policy. The query fails if a rule was not evaluated."""
        all_evaluated = col("evaluated_bits").bitwiseAND(self.mask) == self.mask
        missing_rule_error = raise_error(
            f"the ledger lacks a rule that policy {self.version} needs"
        )
        return when(all_evaluated, col("failure_bits").bitwiseAND(self.mask)).otherwise(
            missing_rule_error
        )

    def keeps(self) -> Column:
        return self.failures() == 0


# Stored results depend on these bit positions: when a rule changes, assign it a new, unused bit.
TOO_SHORT = Rule("too_short", 0, "n_words < 10")
REPEATED_PASSAGES = Rule("repeated_passages", 1, "100 * n_repeat_words > 20 * n_words")
SYMBOL_HEAVY = Rule("symbol_heavy", 2, "100 * n_symbols > 10 * n_words")
DUPLICATE_LINES = Rule("duplicate_lines", 3, "100 * n_dup_lines > 50 * n_lines")
ODD_WORD_LENGTH = Rule(
    "odd_word_length", 4, "word_chars < 2 * n_words OR word_chars > 15 * n_words"
)
REPEATED_ADJACENT_WORDS = Rule("stuttering", 5, "100 * n_stutters > 25 * n_words")
MOSTLY_UPPERCASE = Rule("shouting", 6, "n_upper > n_lower")

RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    SYMBOL_HEAVY,
    DUPLICATE_LINES,
    ODD_WORD_LENGTH,
    REPEATED_ADJACENT_WORDS,
    MOSTLY_UPPERCASE,
)

BASE_POLICY = Policy("base-1", (TOO_SHORT, REPEATED_PASSAGES))
PROSE_POLICY = Policy("prose-1", RULES)


def evaluate_rules(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, metrics, ``failure_bits`` and ``evaluated_bits``.

    All metrics are zero for a null or empty text. A rule passes if its predicate is null, and so
    does a metric that is exactly at a built-in threshold.
    """
    if len({rule.bit for rule in rules if 0 <= rule.bit < 63}) < len(rules):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    metrics = documents.select(
        "doc_id", map_texts(col("text"), _measure_batch, schema).alias("measured")
    )
    bits = (
        when(expr(rule.fails), 1 << rule.bit).otherwise(0).cast("long")
        for rule in rules
    )
    return metrics.select("doc_id", "measured.*").withColumns(
        {
            "failure_bits": reduce(
                lambda acc, bit: acc.bitwiseOR(bit), bits, lit(0).cast("long")
            ),
            "evaluated_bits": lit(_rule_bitmask(rules)).cast("long"),
        }
    )


def write_rule_results(
    documents: DataFrame, path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write the rule results as Parquet to a new directory and read them back."""
    evaluate_rules(documents, rules).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def apply_policy(rule_results: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the ``kept`` flag, ``failed_rules`` names and ``policy`` version to the rule results."""
    rule_names = (
        when(_has_rule_bit(policy.failures(), rule), rule.name) for rule in policy.rules
    )
    failed_rules = array_compact(array(*rule_names).cast("array<string>"))
    policy_columns = {
        "kept": policy.keeps(),
        "failed_rules": failed_rules,
        "policy": lit(policy.version),
    }
    return rule_results.withColumns(policy_columns)


def compute_ablations(
    rule_results: DataFrame, policy: Policy = PROSE_POLICY
) -> DataFrame:
    """Compute the effect of removing each ``rule`` from a policy.

    ``failed_documents`` counts the documents that fail the rule. ``rescued_documents`` and
    ``rescued_words`` cover those that fail only this rule and would be kept without it.
    ``implied_bits`` is the bitmask of failures that always co-occur with it: if that includes another
    rule, this one is redundant. It is null if no document fails the rule.
    """
    rule_structs = array(
        *(struct(lit(rule.name), lit(rule.bit)) for rule in policy.rules)
    )
    failure_counts = _count_documents_and_words(
        rule_results, failures=policy.failures()
    ).select("*", inline(rule_structs).alias("rule", "bit"))
    fails_rule = bit_get("failures", "bit") == 1
    is_only_failure = fails_rule & (bit_count("failures") == 1)
    return failure_counts.groupBy("rule", "bit").agg(
        F.sum(col("documents") * fails_rule.cast("long")).alias("failed_documents"),
        F.sum(col("documents") * is_only_failure.cast("long")).alias(
            "rescued_documents"
        ),
        F.sum(col("words") * is_only_failure.cast("long")).alias("rescued_words"),
        bit_and(when(fails_rule, col("failures"))).alias("implied_bits"),
    )


def compare_policies(
    rule_results: DataFrame, before: Policy, after: Policy
) -> DataFrame:
    """Count ``documents`` and ``words`` for each combination of ``kept_before`` and ``kept_after``."""
    return _count_documents_and_words(
        rule_results, kept_before=before.keeps(), kept_after=after.keeps()
    )


def _count_documents_and_words(
    rule_results: DataFrame, **group_keys: Column
) -> DataFrame:
    groups = rule_results.groupBy(
        *(key.alias(name) for name, key in group_keys.items())
    )
    return groups.agg(count("*").alias("documents"), F.sum("n_words").alias("words"))


def _rule_bitmask(rules: Iterable[Rule]) -> int:
    return sum({1 << rule.bit for rule in rules})


def _has_rule_bit(bits: Column, rule: Rule) -> Column:
    return bits.bitwiseAND(1 << rule.bit) != 0


def _measure_batch(texts: pa.Array) -> pa.Array:
    struct_type = pa.struct([(name, pa.int64()) for name in MEASUREMENTS])
    return pa.array([_measure_text(text) for text in to_utf8_bytes(texts)], struct_type)


def _measure_text(text: bytes) -> dict[str, int]:
    def count_chars(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text.decode()) - count_chars(WHITESPACE_BYTES),
        "n_symbols": count_chars(SYMBOLS),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stutters": sum(map(eq, words, words[1:])),
        "n_upper": count_chars(string.ascii_uppercase.encode()),
        "n_lower": count_chars(string.ascii_lowercase.encode()),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = np.flatnonzero(np.fromiter(map(counts.get, ngrams), np.int64) > 1)
    return int(np.minimum(np.diff(starts), WINDOW_WORDS).sum()) + WINDOW_WORDS
