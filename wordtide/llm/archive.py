"""A content-addressed archive of WARC records.

The archive consists of two Parquet tables. ``payloads`` stores each distinct payload once, keyed by
its SHA-256 digest (its *address*). ``headers`` stores each record's exact header bytes and payload
address. Joining them reconstructs the records byte for byte. Addresses are verified on write, by
comparing payloads that share an address, and on read, by rehashing each payload.

Payloads are bucketed by address, so the join shuffles only the headers.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from wordtide.llm.warc import format_header_block, sha1_base32
from wordtide.operators.lookup import join_lookup
from wordtide.session import get_parallelism, settings
from wordtide.storage import Location, materialize

PAGE_ID_FIELD = "Page-ID"
# The WARC profile for a revisit record whose payload is identical to one stored elsewhere.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Payloads with more references than this would skew the bucketed join, so they are joined separately.
MAX_BUCKETED_REFERENCES = 10_000

_PAYLOAD_FOLDER_PREFIX = "payloads-"
# The payload shuffle is as large as the input, so clean up its files right after the write.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class ContentArchive:
    """An archive stored in ``folder``. Supports only one writer at a time.

    Payloads are committed before the headers that reference them, so a failed job leaves at worst
    unreferenced payloads and is safe to retry.
    """

    spark: SparkSession
    folder: str

    def add_records(self, records: DataFrame) -> None:
        """Append all ``header`` and ``payload`` rows, including duplicates. Nulls are treated as empty."""
        payload = _bytes("payload")
        self._add_payloads(records.select(payload.alias("payload")))
        self._add_headers(
            records.select(_bytes("header").alias("header"), _content_address(payload))
        )

    def add_pages(
        self, pages: DataFrame, fetched_at: datetime, min_revisit_bytes: int = 0
    ) -> None:
        """Append a WARC record for each row of ``page_id``, ``url`` and ``html``.

        When pages in this batch share a payload of at least ``min_revisit_bytes``, the one with the
        lowest id (nulls last) becomes the ``response`` and the rest become ``revisit`` records that
        refer to it. A null ``html`` is treated as empty and a null ``url`` as ``about:blank``. Rows
        are deduplicated on all three columns.
        """
        payload = _bytes("html")
        self._add_payloads(pages.select(payload.alias("payload")))
        page_metadata = pages.select(
            "page_id",
            col("url").cast("string"),
            _content_address(payload),
            octet_length(payload).alias("size"),
            sha1_base32(payload).alias("sha1"),
        )
        with_record_ids = page_metadata.distinct().withColumn(
            "record_id", _record_id(fetched_at)
        )
        captures = materialize(with_record_ids, "captures")
        sort_key = struct(col("page_id").isNull(), "page_id", "record_id", "url")
        originals = captures.groupBy("address").agg(F.min(sort_key).alias("original"))
        is_revisit = (col("size") >= min_revisit_bytes) & (
            col("record_id") != col("original.record_id")
        )
        header = _page_header(is_revisit, fetched_at).cast("binary").alias("header")
        payload_address = when(~is_revisit, col("address")).alias("address")
        self._add_headers(
            join_lookup(captures, originals, ["address"]).select(
                header, payload_address
            )
        )

    def payloads(self) -> DataFrame:
        """Return each stored ``payload`` with its ``address``."""
        with self._payload_table() as table:
            return self.spark.table(table)

    def records(self) -> DataFrame:
        """The ``header`` and ``payload`` of every record. A lost or changed payload is an error."""
        headers = self.spark.read.schema("header binary, address binary").parquet(
            f"{self.folder}/headers"
        )
        address = col("address")
        all_payloads = self.payloads()
        ref_counts = headers.dropna().groupBy("address").count()
        hot_keys = materialize(
            ref_counts.filter(col("count") > MAX_BUCKETED_REFERENCES), "popular"
        )
        error = raise_error(
            concat(lit("the archive has lost or changed payload "), F.hex(address))
        )

        def join_payloads(headers_df: DataFrame, payloads_df: DataFrame) -> DataFrame:
            # Avoid a broadcast join: the payloads' on-disk size is a poor estimate of their in-memory size.
            joined = headers_df.join(payloads_df.hint("merge"), "address", "left")
            payload = when(
                _content_address(col("payload")) == address, col("payload")
            ).otherwise(error)
            return joined.select("header", payload.alias("payload"))

        header_only = headers.filter(address.isNull()).select(
            "header", lit(b"").alias("payload")
        )
        records = header_only.union(
            join_payloads(
                headers.dropna().join(hot_keys, "address", "left_anti"), all_payloads
            )
        )
        if hot_keys.isEmpty():
            return records
        # Materialize the few hot keys without bucketing so that AQE can split the skewed join.
        hot_payloads = materialize(
            all_payloads.join(hot_keys, "address", "left_semi"), "popular-payloads"
        )
        hot_headers = materialize(
            headers.join(hot_keys, "address", "left_semi"), "popular-headers"
        )
        return records.union(join_payloads(hot_headers, hot_payloads))

    def _add_payloads(self, df: DataFrame) -> None:
        by_address = df.groupBy(_content_address(col("payload")))
        min_payload = F.min("payload")
        max_payload = F.max("payload")
        verified = when(min_payload == max_payload, min_payload).otherwise(
            raise_error("two payloads share an address")
        )
        deduplicated = by_address.agg(verified.alias("payload"))
        with self._payload_table() as table, settings(
            self.spark, _SHUFFLE_CLEANUP_CONF
        ):
            existing_addresses = self.spark.table(table).select("address")
            deduplicated.join(
                existing_addresses, "address", "left_anti"
            ).write.insertInto(table)

    def _add_headers(self, df: DataFrame) -> None:
        df.write.parquet(f"{self.folder}/headers", mode="append", compression="zstd")

    @contextmanager
    def _payload_table(self) -> Iterator[str]:
        """Temporarily register the payloads as a table, since Spark reads bucketing only from the catalog.

        The table is external, so dropping it keeps its files. The folder name records the bucket
        count, which is the shuffle parallelism of the session that created the archive.
        """
        names = Location(self.spark, self.folder).names()
        payload_folders = (
            name for name in names if name.startswith(_PAYLOAD_FOLDER_PREFIX)
        )
        num_buckets = int(
            next(payload_folders, "").removeprefix(_PAYLOAD_FOLDER_PREFIX)
            or get_parallelism(self.spark)
        )
        location = Location(
            self.spark, f"{self.folder}/{_PAYLOAD_FOLDER_PREFIX}{num_buckets}"
        )
        location.make_folder()
        table = f"wordtide_payloads_{uuid.uuid4().hex}"
        path = unquote(location.uri())
        self.spark.sql(
            f"CREATE TABLE {table} (address binary, payload binary) USING parquet "
            f"CLUSTERED BY (address) SORTED BY (address) INTO {num_buckets} BUCKETS "
            "OPTIONS (compression 'zstd') LOCATION {path}",
            path=path,
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def _bytes(column_name: str) -> Column:
    return coalesce(col(column_name).cast("binary"), lit(b""))


def _content_address(payload: Column) -> Column:
    return unhex(sha2(payload, 256)).alias("address")


def _record_id(fetched_at: datetime) -> Column:
    """Build a name-based UUID so that each capture's id is stable across reruns."""
    digest = md5(
        concat(
            lit(fetched_at.isoformat()), to_json(struct("page_id", "url", "address"))
        )
    )
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    """Return the page URL, percent-encoding whitespace that could terminate a header field."""
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def _page_header(is_revisit: Column, fetched_at: datetime) -> Column:
    date = lit(fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": col("size"),
    }
    http_header = format_header_block("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(col("url")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, _target_uri(col("original.url"))),
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(format_header_block("WARC/1.1", warc_fields), http_header)
