"""Plans for routing words to tagged outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr

from wordtide.functions.text import raw_words, utf16_length
from wordtide.jobs.routing import RoutedStore, start_route_and_count
from wordtide.operators.records import POSITION_COLUMNS, decode_payloads
from wordtide.operators.routing import LENGTH_TAGS, RoutingRule, add_suffix, route_words
from wordtide.operators.words import posexplode_words, union_all
from wordtide.plans import sql
from wordtide.plans.workspace import Workspace
from wordtide.sinks.folder import ParquetSink
from wordtide.sinks.keyed_table import KeyedTable
from wordtide.sources.capture import CaptureReader
from wordtide.sources.replay import run_replays
from wordtide.streaming.runtime import drain

_ROUTED_BY_LENGTH = f"""(
    SELECT CASE sign(size - 5) WHEN 1 THEN 'overFive' WHEN 0 THEN 'equalFive' ELSE 'main' END AS tag,
           word || CASE sign(size - 5) WHEN 1 THEN '>5' WHEN 0 THEN '=5' ELSE '' END AS word
    FROM (SELECT word, {sql.WORD_LENGTH} AS size FROM {sql.unnest_raw_words("socket_lines")}))"""


def socket_route_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route socket words by length, count the short ones and return the union of the three outputs."""
    workspace = Workspace(spark, "routes")
    lines = CaptureReader(spark, data_dir).stream("socket_lines")
    sinks = {tag: ParquetSink(workspace.path(tag)) for tag in LENGTH_TAGS}
    drain(start_route_and_count(lines, sinks, workspace.checkpoint))
    schema = "word string, count bigint, line string"
    return union_all(
        [
            sink.read(spark, schema).select(lit(tag).alias("tag"), "*")
            for tag, sink in sinks.items()
        ]
    )


SOCKET_ROUTE_AND_COUNT_SQL = f"""
SELECT tag, word, if(tag = 'main', row_number() OVER (PARTITION BY tag, word), 1) AS count,
       word || ' : ' || count AS line
FROM {_ROUTED_BY_LENGTH}
"""


def routed_store_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write routed words to a store, then count them by tag and word in a downstream job."""
    workspace = Workspace(spark, "routed-store")
    replay = CaptureReader(spark, data_dir).replay("socket_lines", "arrived_at", "line")
    store = RoutedStore(workspace.path("store"))
    counts = KeyedTable(
        workspace.path("counts"),
        "tag string, word string, count bigint",
        ["tag", "word"],
    )
    run_replays(
        [replay],
        lambda: store.start_filling(replay.stream, workspace.path("router")),
        lambda: store.start_counting(spark, counts, workspace.path("counter")),
    )
    return counts.read(spark)


ROUTED_STORE_AND_COUNT_SQL = (
    f"SELECT tag, word, count(*) AS count FROM {_ROUTED_BY_LENGTH} GROUP BY ALL"
)


def user_rule_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route topic words by custom rules for mentions and hashtags, numbers and long words, with a default."""
    rules = [
        RoutingRule(
            "marked",
            lambda word: word.rlike(r"(?s)\A[@#]."),
            lambda word: substr(word, lit(2)),
        ),
        RoutingRule("number", lambda word: word.rlike(r"\A[0-9]+\z")),
        RoutingRule("long", lambda word: utf16_length(word) > 5, add_suffix(">5")),
    ]
    lines = decode_payloads(CaptureReader(spark, data_dir).records("payload"))
    return route_words(
        posexplode_words(lines, raw_words, POSITION_COLUMNS), rules
    ).select(*POSITION_COLUMNS, "pos", "tag", "word")


USER_RULE_ROUTING_SQL = f"""
SELECT topic, partition_id, record_offset, pos, tag,
       CASE tag WHEN 'marked' THEN word[2:] WHEN 'long' THEN word || '>5' ELSE word END AS word
FROM (SELECT *, CASE WHEN word[1] IN ('@', '#') AND length(word) > 1 THEN 'marked'
                     WHEN regexp_full_match(word, '[0-9]+') THEN 'number'
                     WHEN {sql.WORD_LENGTH} > 5 THEN 'long' ELSE 'main' END AS tag
      FROM {sql.unnest_raw_words(sql.RECORDS)})
"""
