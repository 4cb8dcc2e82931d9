"""Line framing for raw byte chunks read from text connections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    decode,
    encode,
    greatest,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
)

from wordtide.functions.text import decode_utf8, strip_trailing_cr
from wordtide.operators.blocks import range_block_id
from wordtide.operators.running import running_aggregate
from wordtide.sinks.base import Sink
from wordtide.streaming.ordered import OrderedOperator, get_state_for_batch_keys

# This charset maps bytes to characters one to one, so string functions can split raw bytes.
BYTE_PRESERVING_ENCODING = "ISO-8859-1"
FINAL_BATCH_ID = -1


class LineFramer(OrderedOperator):
    """Reassembles ``conn_id, chunk_no, payload`` chunks into ``conn_id, line_no, line, last_chunk_no``.

    A running count of line feeds assigns each fragment to a line, so fragments are grouped per
    line rather than per connection. Lines are decoded after concatenation, which restores
    multi-byte characters split across chunks. Chunks are deduplicated. The state holds each
    connection's incomplete line.
    """

    @property
    def state_keys(self) -> Sequence[str]:
        return ("conn_id",)

    def state_shape(self, df: DataFrame) -> DataFrame:
        chunk_no_cols = (
            col("chunk_no").alias(name) for name in ("last_chunk_no", "seen_chunk_no")
        )
        return df.select(
            "conn_id", lit(0).cast("long").alias("line_no"), "payload", *chunk_no_cols
        )

    def condense(self, df: DataFrame) -> DataFrame:
        return df.select("conn_id", "chunk_no", "payload").distinct()

    def advance(self, df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return one row per line updated by the batch. Each connection's last line is not ``finished``."""
        last_seen_df = state_df.select("conn_id", "seen_chunk_no")
        is_new = col("seen_chunk_no").isNull() | (
            col("chunk_no") > col("seen_chunk_no")
        )
        new_chunks_df = df.join(last_seen_df, "conn_id", "left").filter(is_new)
        incomplete_lines_df = get_state_for_batch_keys(
            df, state_df, ["conn_id"]
        ).select(
            "conn_id",
            coalesce("last_chunk_no", "seen_chunk_no").alias("chunk_no"),
            "payload",
            "line_no",
            "seen_chunk_no",
        )
        chunks_df = new_chunks_df.unionByName(
            incomplete_lines_df, allowMissingColumns=True
        )
        return _concat_fragments(
            _split_into_fragments(
                chunks_df, range_block_id(df, ["conn_id", "chunk_no"])
            )
        )

    def results(self, intermediate_df: DataFrame) -> DataFrame:
        return _select_lines(
            intermediate_df.filter("finished"),
            strip_trailing_cr(decode_utf8(col("payload"))),
        )

    def next_state(self, intermediate_df: DataFrame) -> DataFrame:
        return intermediate_df.filter(~col("finished")).drop("finished")

    def unfinished_lines(self, state_df: DataFrame) -> DataFrame:
        """Return any bytes after each connection's last line feed as its final line."""
        return _select_lines(
            state_df.filter(length("payload") > 0), decode_utf8(col("payload"))
        )

    def close(self, df: DataFrame, sink: Sink, checkpoint: str) -> None:
        """Flush incomplete lines to the sink. Call only after the stream has ended permanently."""
        state_df = self.state_table(df, checkpoint).read(df.sparkSession)
        sink.write(self.unfinished_lines(state_df), FINAL_BATCH_ID)


def _split_into_fragments(chunks_df: DataFrame, block_id: Column) -> DataFrame:
    """Split chunks on line feeds and assign a line number to each fragment."""
    split_df = chunks_df.withColumn(
        "pieces", split(decode("payload", BYTE_PRESERVING_ENCODING), "\n")
    ).drop("payload")
    line_feed_count = size("pieces") - 1
    split_df = split_df.withColumns(
        {
            "line_feeds": line_feed_count,
            "lines_ended": coalesce("line_no", lit(0)) + line_feed_count,
        }
    )
    cumulative_df = running_aggregate(
        split_df, ["conn_id"], ["chunk_no"], {"lines_ended": F.sum}, block_id
    )
    fragments_df = cumulative_df.select(
        "*", posexplode("pieces").alias("place", "piece")
    )
    remaining_line_feeds = col("line_feeds") - col("place")
    return fragments_df.withColumns(
        {
            "line_no": col("lines_ended") - remaining_line_feeds,
            "finished": remaining_line_feeds > 0,
        }
    )


def _concat_fragments(fragments_df: DataFrame) -> DataFrame:
    has_bytes = col("piece") != ""
    sorted_fragments = sort_array(
        collect_list(when(has_bytes, struct("chunk_no", "piece")))
    )
    return fragments_df.groupBy("conn_id", "line_no").agg(
        encode(
            array_join(sorted_fragments["piece"], ""), BYTE_PRESERVING_ENCODING
        ).alias("payload"),
        F.max(when(has_bytes | col("finished"), col("chunk_no"))).alias(
            "last_chunk_no"
        ),
        F.max(greatest("chunk_no", "seen_chunk_no")).alias("seen_chunk_no"),
        F.max("finished").alias("finished"),
    )


def _select_lines(df: DataFrame, line: Column) -> DataFrame:
    return df.select("conn_id", "line_no", line.alias("line"), "last_chunk_no")
