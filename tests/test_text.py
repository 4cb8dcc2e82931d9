"""Tests for decoding, tokenization and the three output styles."""

import random

import pytest
from pyspark.sql.functions import col

from tests.helpers import collect_sorted, split_normalized, split_raw
from wordtide.functions.styles import CountStyle, parse_any_style
from wordtide.functions.text import (
    decode_utf8,
    cooccurrence_pairs,
    normalized_words,
    raw_words,
    text_lines,
    utf16_length,
)

EMOJIS = "\U0001f600" * 3

# Each case is (line, expected raw words, expected normalized words).
TOKEN_CASES = [
    ("a b", ["a", "b"], ["a", "b"]),
    ("a  b", ["a", "", "b"], ["a", "b"]),
    (" a", ["", "a"], ["a"]),
    ("a  ", ["a"], ["a"]),
    ("", [""], []),
    (" \t ", [], []),
    ("a\tb\x0bc\fd\re\nf", list("abcdef"), list("abcdef")),
    ("a\N{NO-BREAK SPACE}b", ["a\N{NO-BREAK SPACE}b"], ["a", "b"]),
    ("a \N{LINE SEPARATOR}", ["a", "\N{LINE SEPARATOR}"], ["a"]),
    ("Ab, ab", ["Ab,", "ab"], ["ab", "ab"]),
    ("it's x_1-y", ["it's", "x_1-y"], ["it", "s", "x_1", "y"]),
    ("Café über", ["Café", "über"], ["caf", "ber"]),
    (EMOJIS, [EMOJIS], []),
    ("İx \N{KELVIN SIGN}x", ["İx", "\N{KELVIN SIGN}x"], ["i", "x", "kx"]),
    (None, [], None),
]


def evaluate(spark, expression, values, value_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return [result for (result,) in df.select(expression(col("value"))).collect()]


def random_lines(count):
    rng = random.Random(7)
    alphabet = "aZ9_ \t\n\x0b\f\r\x1c\x85\xa0İéß-\N{KELVIN SIGN}\N{IDEOGRAPHIC SPACE}\U0001f600"
    return ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(count)]


def test_tokenizers_on_edge_cases(spark):
    lines, expected_raw, expected_normalized = map(list, zip(*TOKEN_CASES))
    assert evaluate(spark, raw_words, lines) == expected_raw
    assert evaluate(spark, normalized_words, lines) == expected_normalized


@pytest.mark.parametrize(
    ("expression", "rule"),
    [
        (raw_words, split_raw),
        (normalized_words, split_normalized),
        (utf16_length, lambda line: len(line.encode("utf-16-be")) // 2),
    ],
    ids=["raw words", "normalized words", "length"],
)
def test_expressions_match_python_reference_on_random_lines(spark, expression, rule):
    lines = random_lines(3000)
    assert evaluate(spark, expression, lines) == [rule(line) for line in lines]


@pytest.mark.parametrize("language", ["tr", "lt"])
def test_lowercasing_is_locale_independent(spark, language):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class(language))
    try:
        assert evaluate(spark, normalized_words, ["IDLE Ìa İx"]) == [
            ["idle", "a", "i", "x"]
        ]
    finally:
        locale_class.setDefault(original_locale)


def test_decode_utf8_replaces_each_maximal_malformed_subsequence_once(spark):
    rng = random.Random(3)
    boundary_bytes = bytes.fromhex("0061808f909fa0bfc0c2dfe0e1edeff0f1f4f5ff")
    payloads = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(5000)
    ]
    assert evaluate(spark, decode_utf8, payloads, "binary") == [
        payload.decode(errors="replace") for payload in payloads
    ]


def test_text_lines_splits_on_line_feeds_only(spark):
    cases = {
        "": [],
        "\n": [""],
        "a\r\nb": ["a", "b"],
        "a\r\r\n\n": ["a\r", ""],
        "a\rb\r": ["a\rb\r"],
    }
    assert evaluate(spark, text_lines, [*cases, None]) == [*cases.values(), None]


def test_cooccurrence_pairs_respect_max_distance(spark):
    actual = evaluate(
        spark,
        lambda line: cooccurrence_pairs(raw_words(line), reach=2),
        ["a b c d", "a", " "],
    )
    assert [["".join(pair) for pair in pairs] for pairs in actual] == [
        ["ab", "bc", "cd", "ac", "bd"],
        [],
        [],
    ]


@pytest.mark.parametrize(
    ("style", "line"),
    [
        (CountStyle.SPACED, "w : 3"),
        (CountStyle.COMPACT, "w: 3"),
        (CountStyle.TUPLE, "(w,3)"),
    ],
)
def test_styles_round_trip(spark, style, line):
    words = ["w", "", ":", "a:", "(a,1)", ",", ")", "%s", "%d$", EMOJIS, "a\x85b"]
    counts_df = spark.createDataFrame(
        [(word, 3) for word in words] + [("big", 10**18 - 1)], ["word", "count"]
    )
    lines_df = counts_df.select(style.format().alias("line"))
    parsed_df = lines_df.select(parse_any_style(col("line")).alias("parsed")).select(
        "parsed.*"
    )
    assert (line,) in collect_sorted(lines_df)
    assert collect_sorted(parsed_df) == [
        (style.name.lower(), *row) for row in collect_sorted(counts_df)
    ]


def test_malformed_output_lines_parse_to_null(spark):
    # Synthetic test data.
    malformed = [
        "w : 0",
        "w : 03",
        "w : -1",
        "w : 3 ",
        "w : 3\n",
        "a b : 3",
        "(w,3",
        f"w: {10**18}",
        "",
        None,
    ]
    assert evaluate(spark, parse_any_style, malformed) == [None] * len(malformed)
