"""Word co-occurrence statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, inline, least

from wordtide.functions.text import cooccurrence_pairs, normalized_words
from wordtide.operators.words import count_words
from wordtide.storage import materialize


def count_cooccurrences(lines_df: DataFrame, reach: int = 1) -> DataFrame:
    """Count co-occurrences (``meetings``) within ``reach`` positions for each pair ``word_a`` < ``word_b``."""
    pairs_df = lines_df.select(
        inline(cooccurrence_pairs(normalized_words(col("line")), reach))
    )
    word_cols = ("first_word", "second_word")
    return (
        pairs_df.filter(col("first_word") != col("second_word"))
        .groupBy(
            least(*word_cols).alias("word_a"), greatest(*word_cols).alias("word_b")
        )
        .agg(count("*").alias("meetings"))
    )


def compute_cooccurrence_lift(
    lines_df: DataFrame, reach: int, min_meetings: int
) -> DataFrame:
    """Return frequent word pairs with their ``lift``, the ratio of observed to expected co-occurrences."""
    pairs_df = materialize(count_cooccurrences(lines_df, reach), "meetings")
    exploded_df = pairs_df.select(
        explode(array("word_a", "word_b")).alias("word"), "meetings"
    )
    marginals_df = exploded_df.groupBy("word").agg(F.sum("meetings").alias("count"))
    frequent_df = _with_word_counts(
        pairs_df.filter(col("meetings") >= min_meetings), marginals_df
    )
    total_count = pairs_df.agg(F.sum("meetings")).scalar()
    lift = (
        2.0
        * total_count
        * col("meetings")
        / (col("count_a").cast("double") * col("count_b"))
    )
    return frequent_df.select("word_a", "word_b", "meetings", lift.alias("lift"))


def build_phrase_edges(
    texts_df: DataFrame, min_meetings: int = 3, max_ratio: int = 10
) -> DataFrame:
    """Return frequent adjacent pairs whose summed word counts are at most ``max_ratio`` times the pair count."""
    frequent_df = count_cooccurrences(texts_df).filter(col("meetings") >= min_meetings)
    with_counts_df = _with_word_counts(
        frequent_df, count_words(texts_df, normalized_words)
    )
    is_collocation = max_ratio * col("meetings") >= col("count_a") + col("count_b")
    return with_counts_df.filter(is_collocation).select("word_a", "word_b")


def _with_word_counts(pairs_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add ``count_a`` and ``count_b`` by joining a ``word, count`` lookup table."""
    counts_df = materialize(counts_df, "word-counts")
    for side in "ab":
        pairs_df = pairs_df.join(
            counts_df.toDF(f"word_{side}", f"count_{side}"), f"word_{side}"
        )
    return pairs_df
