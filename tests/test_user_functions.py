"""Python UDFs and built-in expressions are interchangeable in tokenizers, keys and routing rules."""

from pyspark.sql.functions import length, lower, repeat, upper

from tests.helpers import collect_sorted
from wordtide.functions.python import make_map_udf, make_flat_map_udf
from wordtide.functions.text import raw_words
from wordtide.operators.routing import RoutingRule, route_words, filter_by_tag
from wordtide.operators.words import count_templates, count_words, explode_words
from wordtide.sources.files import from_lines


def test_generator_function_as_tokenizer(spark):
    def split_letters(line):
        yield from line.replace(" ", "")

    counts_df = count_words(
        from_lines(spark, ["ab a", "", None]), make_flat_map_udf(split_letters)
    )
    assert collect_sorted(counts_df) == [("a", 2), ("b", 1)]


def test_tokenizer_can_fan_out_line_to_multiple_outputs(spark):
    def fan_out(line):
        yield "copy", line
        yield from (("digit", character) for character in line if character.isdigit())

    tokenizer = make_flat_map_udf(fan_out, "struct<tag: string, word: string>")
    routed_df = explode_words(from_lines(spark, ["a11", "b"]), tokenizer).select(
        "word.*"
    )
    assert collect_sorted(filter_by_tag(routed_df, "digit"), "word") == [("1",), ("1",)]
    assert collect_sorted(filter_by_tag(routed_df, "copy"), "word") == [
        ("a11",),
        ("b",),
    ]


def test_map_and_key_udfs_match_builtin_expressions(spark):
    lines_df = from_lines(spark, ["Get a", "GET A", "get b", "Put", None])
    udf_counts_df = count_templates(
        lines_df, make_map_udf(str.upper), make_map_udf(len, "int")
    )
    assert collect_sorted(udf_counts_df) == collect_sorted(
        count_templates(lines_df, upper, length)
    )
    assert collect_sorted(udf_counts_df) == [(None, 1, 1), (3, 1, 1), (5, 3, 2)]


def test_routing_applies_first_matching_rule_to_original_word(spark):
    rules = [
        RoutingRule("loud", make_map_udf(str.isupper, "boolean"), lower),
        RoutingRule(
            "short", lambda word: length(word) < 3, lambda word: repeat(word, 3)
        ),
    ]
    routed_df = route_words(
        explode_words(from_lines(spark, ["HI ho there"]), raw_words), rules
    )
    assert collect_sorted(routed_df, "tag", "word") == [
        ("loud", "hi"),
        ("main", "there"),
        ("short", "hohoho"),
    ]
