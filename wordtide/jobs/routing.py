"""Streaming jobs that fan out one stream of lines into tagged outputs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.styles import CountStyle
from wordtide.functions.text import raw_words
from wordtide.operators.ranges import expand_running_counts, explode_range
from wordtide.operators.routing import (
    LENGTH_RULES,
    MAIN_TAG,
    RoutingRule,
    route_words,
    filter_by_tag,
)
from wordtide.operators.words import explode_words, with_formatted_line
from wordtide.session import get_parallelism
from wordtide.sinks.base import Sink
from wordtide.sinks.folder import ParquetSink
from wordtide.sinks.keyed_table import KeyedTable
from wordtide.streaming.runtime import cached, for_each_batch, write_stream
from wordtide.streaming.totals import batch_totals, with_totals


def start_route_and_count(
    lines: DataFrame,
    sinks: Mapping[str, Sink],
    checkpoint: str,
    rules: Sequence[RoutingRule] = LENGTH_RULES,
) -> StreamingQuery:
    """Route raw words to the sink for their tag, as ``word, count, line`` rows.

    Words in ``main`` get a running count; those in side outputs always have a count of 1. One query
    writes all outputs from a single read of the source.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch_totals(batch, ["tag", "word"])) as totals:
            for tag, sink in sinks.items():
                words = filter_by_tag(totals, tag).select("word", "added", "total")
                if tag == MAIN_TAG:
                    counts = expand_running_counts(words)
                else:
                    occurrences = explode_range(words, lit(1), col("added"), "copy")
                    counts = occurrences.select(
                        "word", lit(1).cast("long").alias("count")
                    )
                sink.write(with_formatted_line(counts, CountStyle.SPACED), batch_id)

    # The rows and their totals both reuse this shuffle, which avoids scanning the source twice.
    repartitioned = lines.select("line").repartition(
        get_parallelism(lines.sparkSession)
    )
    routed = route_words(explode_words(repartitioned, raw_words), rules)
    counted = with_totals(routed, ["tag", "word"], only=col("tag") == MAIN_TAG)
    return for_each_batch(counted, write_batch, checkpoint, "update")


class RoutedStore:
    """Stores routed words once, partitioned by tag, for any number of downstream consumers."""

    COLUMNS = "tag string, word string"

    def __init__(self, path: str):
        self._folder = ParquetSink(path, partition_by=["tag"])

    def start_filling(
        self,
        lines: DataFrame,
        checkpoint: str,
        rules: Sequence[RoutingRule] = LENGTH_RULES,
    ) -> StreamingQuery:
        """Route the raw words of a stream into the store."""
        return write_stream(
            route_words(explode_words(lines, raw_words), rules),
            self._folder,
            checkpoint,
        )

    def start_counting(
        self, spark: SparkSession, table: KeyedTable, checkpoint: str
    ) -> StreamingQuery:
        """Stream from the store and upsert ``tag, word, count`` rows into ``table``."""
        counts = (
            self._folder.read_stream(spark, self.COLUMNS).groupBy("tag", "word").count()
        )
        return write_stream(counts, table, checkpoint, "update")

    def read_tag(self, spark: SparkSession, tag: str) -> DataFrame:
        """Read the committed rows for one tag, scanning only its partition."""
        return filter_by_tag(self._folder.read(spark, self.COLUMNS), tag)
