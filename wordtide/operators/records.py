"""Decode, encode and deduplicate topic records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    is_valid_utf8,
    octet_length,
    split,
    unix_micros,
    uuid,
    when,
)

from wordtide.functions.headers import (
    RECORD_ID_HEADER,
    RECORD_TIME_HEADER,
    get_header,
    make_headers,
)
from wordtide.functions.text import decode_utf8

POSITION_COLUMNS = ("topic", "partition_id", "record_offset")


def decode_payloads(records: DataFrame) -> DataFrame:
    """Decode the payload as UTF-8 into ``line``. A null payload gives a null line."""
    return records.withColumn("line", decode_utf8(col("payload")))


def payload_size() -> Column:
    """Return the payload size in bytes, or null for a null payload."""
    return octet_length("payload").cast("long")


def with_payload_status(records: DataFrame) -> DataFrame:
    """Add a payload ``status`` column: ``null``, ``malformed`` (invalid UTF-8) or ``ok``."""
    payload = col("payload")
    status = (
        when(payload.isNull(), "null")
        .when(is_valid_utf8(payload.cast("string")), "ok")
        .otherwise("malformed")
    )
    return records.withColumn("status", status)


def deduplicate_records(records: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate a captured log, returning the topic, partition, offset and given columns.

    Redeliveries are exact duplicates, so ``distinct`` is enough. Partial aggregation collapses them
    before the shuffle, however many times a record was delivered.
    """
    return records.select(*POSITION_COLUMNS, *columns).distinct()


def to_records(
    lines: DataFrame, id_col: str | None = None, time: str | None = None
) -> DataFrame:
    """Build keyless records with ``line`` as the payload and optional id and time headers."""
    headers = {}
    if id_col is not None:
        headers[RECORD_ID_HEADER] = col(id_col)
    if time is not None:
        headers[RECORD_TIME_HEADER] = unix_micros(time)
    return lines.select(
        col("line").cast("binary").alias("payload"),
        make_headers(headers).alias("headers"),
    )


def position_id() -> Column:
    """Return ``partition:offset:topic``, for use as the record id when copying a record."""
    return concat_ws(":", "partition_id", "record_offset", "topic")


def parse_source_position() -> list[Column]:
    """Parse ``partition_id`` and ``record_offset`` from a record id built by ``position_id``."""
    parts = split(get_header(RECORD_ID_HEADER).cast("string"), ":")
    return [
        parts[i].cast("long").alias(name) for i, name in enumerate(POSITION_COLUMNS[1:])
    ]


def retry_dedup_key() -> Column:
    """Return the deduplication key for retries: the record id, or a random UUID if it is missing."""
    return coalesce(get_header(RECORD_ID_HEADER), uuid().cast("binary"))


def drop_retries(records: DataFrame) -> DataFrame:
    """Deduplicate a batch DataFrame by record id, keeping all records that have no id.

    A broker may store a record twice if the producer failed mid-write.
    """
    if records.isStreaming:
        raise ValueError(
            "this would keep every id for ever; use jobs.delivery.lines_once on a stream"
        )
    return (
        records.withColumn("_id", retry_dedup_key()).dropDuplicates(["_id"]).drop("_id")
    )
