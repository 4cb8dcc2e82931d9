"""Read and write WARC (ISO 28500) files as DataFrames.

Each record is a row with two binary columns. ``header`` holds the exact bytes preceding the payload:
the WARC headers and, for HTTP messages, the status line and HTTP headers. ``payload`` holds the rest.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    make_valid_utf8,
    nullif,
    regexp_extract,
    sha1,
    substring,
    substring_index,
    translate,
)

from wordtide.functions.arrays import bind_once
from wordtide.llm.task_files import (
    MANIFEST,
    create_output_folder,
    new_file,
    repartition_files,
    open_file,
)
from wordtide.llm.tasks import Batches, map_batches

RECORD_END = b"\r\n\r\n"
# Each record is a separate gzip member, as the standard recommends, so readers can seek to it.
GZIP_LEVEL = 1
BATCH_BYTES = 8 << 20

# Base-32 alphabets: the one Spark's conv() emits, and the RFC 4648 one used by WARC digests.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def sha1_base32(data: Column) -> Column:
    """Return the SHA-1 digest as 32 uppercase Base32 characters, without an algorithm prefix."""

    def hex_to_base32(digest: Column) -> Column:
        chunks = (
            lpad(conv(substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0")
            for i in range(4)
        )
        return translate(concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)

    return bind_once(sha1(data), hex_to_base32)


def format_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block: the start line, the non-null fields and a terminating blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))


def field(header: Column, name: str) -> Column:
    """Extract the value of a WARC header field, or null if it is missing. HTTP headers are ignored."""
    warc_header = substring_index(make_valid_utf8(header.cast("string")), "\r\n\r\n", 1)
    return nullif(
        regexp_extract(warc_header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def write_warc(records_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one ``.warc.gz`` file per task to a new directory and return a ``file, records`` manifest."""
    spark = records_df.sparkSession
    write_partition = partial(_write_file, create_output_folder(spark, output_dir))
    manifest_df = map_batches(
        records_df.select("header", "payload"),
        write_partition,
        "file string, records long",
    )
    manifest_df.write.parquet(f"{output_dir}/{MANIFEST}")
    return spark.read.parquet(f"{output_dir}/{MANIFEST}")


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files into ``header`` and ``payload`` columns.

    Files are streamed, so there is no size limit. Truncated or malformed files raise an error.
    """
    files_df = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.{warc,warc.gz}"
    )
    uris_df = repartition_files(files_df.select("_metadata.file_path"))
    return map_batches(uris_df, _read_files, "header binary, payload binary")


def _write_file(output_dir_uri: str, batches: Batches) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    num_records = 0
    with new_file(output_dir_uri, file_name) as stream:
        for batch in chain([first_batch], batches):
            for header, payload in zip(
                batch["header"].to_pylist(), batch["payload"].to_pylist()
            ):
                stream.write(
                    zlib.compress(
                        header + (payload or b"") + RECORD_END, GZIP_LEVEL, wbits=31
                    )
                )
            num_records += len(batch)
    yield pa.record_batch({"file": [file_name], "records": [num_records]})


def _read_files(batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for uri in (path for batch in batches for path in batch["file_path"].to_pylist()):
        with open_file(uri) as raw_file:
            stream = (
                gzip.GzipFile(fileobj=raw_file)
                if uri.endswith(".gz")
                else io.BufferedReader(raw_file)
            )
            for header, payload in _parse_records(stream, uri):
                rows.append({"header": header, "payload": payload})
                if (
                    buffered_bytes := buffered_bytes + len(header) + len(payload)
                ) >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _parse_records(stream: BinaryIO, uri: str) -> Iterator[tuple[bytes, bytes]]:
    while version_line := stream.readline():
        lines = [version_line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        warc_header = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(warc_header)
        if not version_line.startswith(b"WARC/") or length_match is None:
            raise ValueError(
                f"{uri} holds something other than a WARC record: {warc_header[:80]!r}"
            )
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{uri} has a record that is cut off or has a wrong length"
            )
        http_header_end = (
            block.find(b"\r\n\r\n")
            if _HTTP_CONTENT_TYPE_PATTERN.search(warc_header)
            else -1
        )
        payload_start = http_header_end + 4 if http_header_end >= 0 else 0
        yield warc_header + block[:payload_start], block[payload_start:]
