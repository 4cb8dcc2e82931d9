"""Route words to tagged outputs using ordered rules."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from wordtide.functions.text import utf16_length

# Output tags and threshold for routing by word length.
OVER_FIVE_TAG = "overFive"
EQUAL_FIVE_TAG = "equalFive"
MAIN_TAG = "main"
LENGTH_TAGS = (OVER_FIVE_TAG, EQUAL_FIVE_TAG, MAIN_TAG)
LENGTH_THRESHOLD = 5


@dataclass(frozen=True)
class RoutingRule:
    """A rule that routes words satisfying ``matches`` to output ``tag`` and applies ``rewrite``."""

    tag: str
    matches: Callable[[Column], Column]
    rewrite: Callable[[Column], Column] = lambda word: word


def add_suffix(suffix: str) -> Callable[[Column], Column]:
    """Return a rewrite function that appends ``suffix``."""
    return lambda word: concat(word, lit(suffix))


LENGTH_RULES = (
    RoutingRule(
        OVER_FIVE_TAG,
        lambda word: utf16_length(word) > LENGTH_THRESHOLD,
        add_suffix(">5"),
    ),
    RoutingRule(
        EQUAL_FIVE_TAG,
        lambda word: utf16_length(word) == LENGTH_THRESHOLD,
        add_suffix("=5"),
    ),
)


def route_words(
    words: DataFrame, rules: Sequence[RoutingRule] = LENGTH_RULES
) -> DataFrame:
    """Add the ``tag`` of the first rule that matches each ``word``, and apply that rule's rewrite.

    Rules are evaluated on the original word. Unmatched words go to ``main`` unchanged.
    """
    word = col("word")
    tag, rewritten = lit(MAIN_TAG), word
    for rule in reversed(rules):
        tag = when(rule.matches(word), rule.tag).otherwise(tag)
        rewritten = when(rule.matches(word), rule.rewrite(word)).otherwise(rewritten)
    return words.withColumns({"tag": tag, "word": rewritten})


def filter_by_tag(routed: DataFrame, tag: str) -> DataFrame:
    """Return the rows routed to ``tag``, including duplicates."""
    return routed.filter(col("tag") == tag)


def length_tag(length: Column) -> Column:
    """Return the tag that ``LENGTH_RULES`` assigns to words of the given length."""
    return (
        when(length > LENGTH_THRESHOLD, OVER_FIVE_TAG)
        .when(length == LENGTH_THRESHOLD, EQUAL_FIVE_TAG)
        .otherwise(MAIN_TAG)
    )
