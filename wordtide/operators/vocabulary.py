"""Vocabulary statistics: frequency ranks, word lengths, spelling variants, growth and keywords."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    log,
    struct,
    when,
)

from wordtide.functions.text import normalized_words, raw_words, spellings, utf16_length
from wordtide.functions.times import window_start
from wordtide.operators.lookup import join_lookup
from wordtide.operators.ranking import top_n_per_group
from wordtide.operators.routing import length_tag
from wordtide.operators.running import running_aggregate
from wordtide.operators.words import count_words, explode_words
from wordtide.storage import materialize


def rank_words(totals: DataFrame) -> DataFrame:
    """Add a frequency rank (``place``) and cumulative ``covered_share`` to each ``word, count`` row.

    Both use block-wise running sums, so no single task sorts the whole vocabulary.
    """
    totals = materialize(totals, "totals")
    increments = totals.withColumns(
        {"rarity": -col("count"), "place": lit(1), "covered": col("count")}
    )
    ranked = running_aggregate(
        increments, [], ["rarity", "word"], {"place": F.sum, "covered": F.sum}
    )
    cumulative_share = col("covered") / totals.agg(F.sum("count")).scalar()
    return ranked.select(
        "word", "count", "place", cumulative_share.alias("covered_share")
    )


def profile_word_lengths(lines: DataFrame, by: str) -> DataFrame:
    """Return the routing tag, counts and share of shorter occurrences per group and raw word length."""
    lengths = (
        count_words(lines, raw_words, [by])
        .groupBy(by, utf16_length(col("word")).alias("length"))
        .agg(F.sum("count").alias("occurrences"), count("*").alias("words"))
    )
    window_spec = Window.partitionBy(by)
    shorter_count = F.sum("occurrences").over(window_spec.orderBy("length")) - col(
        "occurrences"
    )
    return lengths.select(
        by,
        "length",
        length_tag(col("length")).alias("tag"),
        "occurrences",
        "words",
        (shorter_count / F.sum("occurrences").over(window_spec)).alias("shorter_share"),
    )


def count_spelling_variants(lines: DataFrame) -> DataFrame:
    """Count the raw spellings that contain each normalized word and find the most frequent one."""
    spelling_counts = count_words(lines, spellings).toDF("spelling", "times")
    variants = explode_words(
        spelling_counts, normalized_words, ["spelling", "times"], text="spelling"
    )
    most_frequent = F.min(struct((-col("times")).alias("rarity"), "spelling"))
    return (
        variants.groupBy("spelling", "times", "word")
        .agg(F.sum("times").alias("occurrences"))
        .groupBy("word")
        .agg(
            F.sum("occurrences").alias("count"),
            count("*").alias("spellings"),
            most_frequent["spelling"].alias("top_spelling"),
            F.max("times").alias("top_count"),
        )
    )


def compute_vocabulary_growth(lines: DataFrame, by: str, seconds: int) -> DataFrame:
    """Count distinct, new and cumulative distinct raw words per group and window."""
    windowed = lines.withColumn(
        "window_start", window_start(col("arrived_at"), seconds)
    )
    active_words = explode_words(windowed, raw_words, [by, "window_start"]).distinct()
    # Grouping sets compute each window's distinct count and each word's first window in one pass.
    stats = active_words.groupingSets(
        [[by, "window_start"], [by, "word"]], by, "window_start", "word"
    ).agg(F.min("window_start").alias("first_window"), count("*").alias("size"))
    window_counts = stats.groupBy(by, col("first_window").alias("window_start")).agg(
        F.sum(when(col("word").isNull(), col("size"))).alias("active_words"),
        count("word").alias("new_words"),
    )
    window_spec = Window.partitionBy(by).orderBy("window_start")
    return window_counts.withColumn("vocabulary", F.sum("new_words").over(window_spec))


def extract_keywords(documents: DataFrame, id_col: str, places: int) -> DataFrame:
    """Return the top ``places`` words of each document by TF-IDF ``score``."""
    term_freqs = materialize(
        count_words(documents, normalized_words, [id_col]), "text-words"
    )
    doc_freqs = term_freqs.groupBy("word").agg(count("*").alias("holders"))
    num_nonempty_docs = term_freqs.agg(count_distinct(id_col)).scalar()
    score = col("count") * log(num_nonempty_docs / col("holders"))
    # Compare scores at six decimal places so that floating-point noise cannot break a tie.
    scored = join_lookup(term_freqs, doc_freqs, ["word"]).withColumns(
        {"score": score, "rounded": F.round(score, 6)}
    )
    keywords = top_n_per_group(scored, [id_col], [desc("rounded"), "word"], places)
    return keywords.select(id_col, "place", "word", "count", "score")
