"""Vocabulary statistics and word co-occurrence analysis."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.functions.text import normalized_words
from wordtide.operators.graphs import find_connected_components, page_rank
from wordtide.operators.neighbours import (
    count_cooccurrences,
    compute_cooccurrence_lift,
    build_phrase_edges,
)
from wordtide.operators.records import decode_payloads
from wordtide.operators.vocabulary import (
    compute_vocabulary_growth,
    extract_keywords,
    profile_word_lengths,
    rank_words,
    count_spelling_variants,
)
from wordtide.operators.words import count_words
from wordtide.plans import sql
from wordtide.plans.counting import WORD_TOTALS_SQL
from wordtide.sources.capture import CaptureReader


def ranked_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words in the text files by frequency, with their cumulative share of occurrences."""
    return rank_words(
        count_words(CaptureReader(spark, data_dir).file_texts(), normalized_words)
    )


RANKED_VOCABULARY_SQL = f"""
SELECT word, count, row_number() OVER ranking AS place,
       sum(count) OVER ranking / sum(count) OVER () AS covered_share
FROM ({WORD_TOTALS_SQL}) WINDOW ranking AS (ORDER BY count DESC, word)
"""


def word_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's word length distribution, showing how a length threshold would affect routing."""
    return profile_word_lengths(
        decode_payloads(CaptureReader(spark, data_dir).records("payload")), by="topic"
    )


WORD_LENGTH_PROFILE_SQL = f"""
SELECT topic, length,
       CASE sign(length - 5) WHEN 1 THEN 'overFive' WHEN 0 THEN 'equalFive' ELSE 'main' END AS tag,
       occurrences, words,
       (sum(occurrences) OVER (PARTITION BY topic ORDER BY length) - occurrences)
           / sum(occurrences) OVER (PARTITION BY topic) AS shorter_share
FROM (SELECT topic, {sql.WORD_LENGTH} AS length, count(*) AS occurrences, count(DISTINCT word) AS words
      FROM {sql.unnest_raw_words(sql.RECORDS)} GROUP BY ALL)
"""


def word_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two tokenizers by counting the raw spellings that map to each normalized word."""
    return count_spelling_variants(
        CaptureReader(spark, data_dir).text_table("socket_lines")
    )


_SPELLINGS = f"""(
    SELECT word AS line, count(*) AS times FROM {sql.unnest_raw_words("socket_lines")} GROUP BY word)"""

WORD_SPELLING_VARIANTS_SQL = f"""
SELECT word, sum(times)::BIGINT AS count, count(DISTINCT line) AS spellings,
       first(line ORDER BY times DESC, line) AS top_spelling, max(times) AS top_count
FROM {sql.unnest_normalized_words(_SPELLINGS)} GROUP BY word
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each topic's vocabulary size per 5-second window, which drives a running count's state size."""
    return compute_vocabulary_growth(
        CaptureReader(spark, data_dir).deliveries(), by="topic", seconds=5
    )


VOCABULARY_GROWTH_SQL = f"""
WITH active AS (
    SELECT DISTINCT topic, {sql.window(5)} AS window_start, word FROM {sql.unnest_raw_words(sql.DELIVERIES)}
), windows AS (
    SELECT topic, window_start, count(*) AS active_words, count(*) FILTER (is_new) AS new_words
    FROM (SELECT *, window_start = min(window_start) OVER (PARTITION BY topic, word) AS is_new
          FROM active)
    GROUP BY ALL
)
SELECT *, (sum(new_words) OVER (PARTITION BY topic ORDER BY window_start))::BIGINT AS vocabulary
FROM windows
"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five keywords of each text file by TF-IDF score."""
    return extract_keywords(
        CaptureReader(spark, data_dir).file_texts(), "file_id", places=5
    )


FILE_KEYWORDS_SQL = f"""
WITH counts AS (
    SELECT file_id, word, count(*) AS count FROM {sql.unnest_normalized_words(sql.FILES)} GROUP BY ALL
), scored AS (
    SELECT *, count * ln(
        (SELECT count(DISTINCT file_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS score
    FROM counts
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY round(score, 6) DESC, word) AS place,
       word, count, score
FROM scored QUALIFY place <= 5
"""


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for word pairs that frequently co-occur within three positions in the socket lines."""
    return compute_cooccurrence_lift(
        CaptureReader(spark, data_dir).text_table("socket_lines"),
        reach=3,
        min_meetings=5,
    )


WORD_COOCCURRENCE_SQL = f"""
WITH pairs AS {sql.cooccurrence_counts("socket_lines", "line_id", reach=3)},
involved AS (
    SELECT word, sum(meetings)::DOUBLE AS m
    FROM (SELECT unnest([word_a, word_b]) AS word, meetings FROM pairs) GROUP BY word
)
SELECT word_a, word_b, meetings, 2 * (SELECT sum(meetings) FROM pairs) * meetings / (a.m * b.m) AS lift
FROM pairs JOIN involved a ON a.word = word_a JOIN involved b ON b.word = word_b
WHERE meetings >= 5
"""


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted PageRank over the graph of adjacent words in the socket lines."""
    return page_rank(
        count_cooccurrences(CaptureReader(spark, data_dir).text_table("socket_lines")),
        "meetings",
    )


WORD_GRAPH_RANK_SQL = f"""
WITH RECURSIVE pairs AS {sql.cooccurrence_counts("socket_lines", "line_id", reach=1)},
arcs AS MATERIALIZED (
    SELECT *, (sum(meetings) OVER (PARTITION BY word))::BIGINT AS strength
    FROM (SELECT unnest([word_a, word_b]) AS word, unnest([word_b, word_a]) AS other, meetings
          FROM pairs)
), nodes AS (SELECT DISTINCT word, strength FROM arcs),
scores(step, size, word, score) AS (
    SELECT 0, count(*) OVER (), word, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT step + 1, size, other, 0.15 / size + 0.85 * sum(score * meetings / strength)
    FROM scores JOIN arcs USING (word) WHERE step < 20 GROUP BY step, size, other
)
SELECT word, strength, score FROM scores JOIN nodes USING (word) WHERE step = 20
"""


def phrase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of words that are frequently adjacent in the text files."""
    return find_connected_components(
        build_phrase_edges(CaptureReader(spark, data_dir).file_texts())
    )


PHRASE_GROUPS_SQL = f"""
WITH RECURSIVE totals AS ({WORD_TOTALS_SQL}),
arcs AS MATERIALIZED (
    SELECT unnest([word_a, word_b]) AS word, unnest([word_b, word_a]) AS other
    FROM {sql.cooccurrence_counts(sql.FILES, "file_id", reach=1)}
    JOIN totals a ON a.word = word_a JOIN totals b ON b.word = word_b
    WHERE meetings >= 3 AND 10 * meetings >= a.count + b.count
), reached(word, origin) AS (
    SELECT word, word FROM arcs UNION SELECT other, origin FROM reached JOIN arcs USING (word)
)
SELECT word, min(origin) AS group_word, count(*) AS group_size FROM reached GROUP BY word
"""
