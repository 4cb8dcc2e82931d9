"""Sources that read lines from text files and in-memory lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, md5, posexplode, unix_micros

from wordtide.functions.text import decode_utf8, text_lines, strip_trailing_cr
from wordtide.operators.words import union_all
from wordtide.session import get_parallelism

# Default input for the file word count.
SAMPLE_LINES = (
    "The tide comes in, the tide goes out,",
    "and every wave brings words about.",
    "We count the words as they come in:",
    "the last wave's total -- then begin.",
)

# By default, Spark ignores files that are more than a week older than the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files or directories into a ``line`` column. A path listed twice is read twice."""
    return union_all([spark.read.text(path, lineSep="\n") for path in paths]).select(
        _line()
    )


def watch_text(
    spark: SparkSession,
    folder: str,
    whole_files: bool = False,
    batch_bytes: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Stream ``file_path``, ``file_name``, ``modified_at`` and ``line`` from files as they arrive.

    Each file is read once, so it must be complete when it is moved in. ``whole_files`` reads each
    file into a single ``line``, which is much faster for many small files.
    ``batch_bytes`` splits a backlog into micro-batches of about that size, oldest files first.
    ``recursive`` includes files at any depth. This scales to large file counts: Spark lists directories
    in parallel when there are more than 32, and skips partition inference when planning a batch.
    """
    # By default, Spark launches one listing task per new file. The source reads this setting from
    # the session for as long as it runs, so it cannot be scoped to query startup.
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(LISTING_PARALLELISM_KEY, str(get_parallelism(spark)))
    reader = spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    modified_at = col("_metadata.file_modification_time").alias("modified_at")
    metadata_cols = "_metadata.file_path", "_metadata.file_name", modified_at
    if whole_files:
        files_df = reader.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(folder)
        return files_df.select(
            *metadata_cols, decode_utf8(col("content")).alias("line")
        )
    return reader.text(folder, lineSep="\n").select(*metadata_cols, _line())


def watch_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``line`` rows from files as they arrive, each with a ``line_id`` that is stable across retries.

    The ID is derived from the file and the line's position in it, so each file is read whole.
    """
    files_df = watch_text(spark, folder, whole_files=True)
    file_id = md5(concat_ws(":", unix_micros("modified_at"), "file_path")).alias(
        "file_id"
    )
    lines_df = files_df.select(file_id, "line").select(
        "file_id", posexplode(text_lines(col("line")))
    )
    return lines_df.select(
        concat_ws(":", "file_id", "pos").alias("line_id"), col("col").alias("line")
    )


def from_lines(spark: SparkSession, lines: Sequence[str] = SAMPLE_LINES) -> DataFrame:
    """Create a DataFrame with a ``line`` column from a list of strings."""
    return spark.createDataFrame([(line,) for line in lines], "line string")


def _line() -> Column:
    return strip_trailing_cr(decode_utf8(col("value"))).alias("line")
