"""Store token ids in Arrow stream files as fixed-length sequences that support zero-copy reads.

Token ids are concatenated in ``doc_id`` order and split into sequences. Each task writes one range
partition to one file, in fixed-size record batches with these columns:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them;
- ``attention_mask``: a fixed-size list that is false only for the padding at the end of a file;
- ``doc_ids`` and ``doc_ends``: the documents that end in this sequence, and their end offsets.

The last two keep document boundaries exact even when the EOS token also occurs inside a text. A
manifest lists each ``file`` with its ``sequences`` and ``tokens`` counts and ``first_token`` offset.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from wordtide.llm.task_files import (
    MANIFEST,
    create_output_folder,
    new_file,
    repartition_files,
    open_file,
)
from wordtide.llm.tasks import Batches, slice_by_bytes, map_batches, sanitize_text
from wordtide.llm.tokens import SLICE_BYTES, Encoding, pack_token_ids
from wordtide.storage import Location

SEQUENCE_LENGTH = 2048
BATCH_TOKENS = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoding: Encoding,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize the documents, write them to a new folder and return its manifest.

    Every row is written; an empty or null text produces only the EOS token. Null document ids sort
    last, and ties are broken by a hash of the text. An empty input produces no token files.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    spark = documents.sparkSession
    # Salt with the source partition id so range partitioning can split large groups of identical rows.
    tiebreaker = xxhash64("text").alias("tie")
    salt = spark_partition_id().alias("origin")
    texts = documents.select(col("doc_id").cast("long"), "text", tiebreaker, salt)
    sort_keys = asc_nulls_last("doc_id"), "tie"
    partitioned = texts.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    write_partition = partial(
        _write_file, create_output_folder(spark, folder), encoding, sequence_length
    )
    sanitized = partitioned.select("doc_id", sanitize_text(col("text")).alias("text"))
    files = map_batches(
        sanitized, write_partition, "file string, sequences long, tokens long"
    )
    first_token = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
    files.withColumn("first_token", first_token).write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``token_ids`` and global token offset (``start``)."""
    manifest = repartition_files(spark.read.parquet(f"{folder}/{MANIFEST}"))
    read_partition = partial(_read_files, Location(spark, folder).uri())
    return map_batches(
        manifest, read_partition, "doc_id long, start long, token_ids binary"
    )


class TokenFile:
    """Random access to the sequences of one file, for use in a training loop.

    Files on a local or mounted disk are memory-mapped, and token ids are returned as zero-copy views.
    """

    def __init__(self, uri: str):
        with open_file(uri) as stream:
            self._batches = list(pa.ipc.open_stream(stream))

    def __len__(self) -> int:
        return len(self._batches[0]) * (len(self._batches) - 1) + len(self._batches[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence."""
        batch_idx, row = divmod(range(len(self))[index], len(self._batches[0]))
        batch = self._batches[batch_idx]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _write_file(
    folder_uri: str, encoding: Encoding, length: int, batches: Batches
) -> Batches:
    sequence_batches = _iter_sequence_batches(batches, encoding, length)
    if (first_batch := next(sequence_batches, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():08d}.arrows"
    num_rows = 0
    num_tokens = 0
    with new_file(folder_uri, file_name) as stream, pa.ipc.new_stream(
        stream, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], sequence_batches):
            writer.write_batch(batch)
            num_rows, num_tokens = (
                num_rows + len(batch),
                num_tokens + batch["attention_mask"].values.true_count,
            )
    yield pa.record_batch(
        {"file": [file_name], "sequences": [num_rows], "tokens": [num_tokens]}
    )


def _iter_sequence_batches(
    batches: Batches, encoding: Encoding, length: int
) -> Batches:
    id_dtype = np.uint16 if encoding.greatest_id < 1 << 16 else np.uint32
    batch_tokens = length * max(1, BATCH_TOKENS // length)
    ids = np.empty(0, id_dtype)
    ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES)
    ):
        chunk_ids, chunk_ends = encoding.encode(chunk["text"])
        ends = np.append(ends, len(ids) + chunk_ends)
        doc_ids = pa.concat_arrays([doc_ids, chunk["doc_id"]])
        ids = np.append(ids, chunk_ids.astype(id_dtype))
        while len(ids) >= batch_tokens:
            num_complete = np.searchsorted(ends, batch_tokens, side="right")
            yield _build_sequence_batch(
                ids[:batch_tokens], ends[:num_complete], doc_ids[:num_complete], length
            )
            ids = ids[batch_tokens:]
            ends = ends[num_complete:] - batch_tokens
            doc_ids = doc_ids[num_complete:]
    if len(ids):
        yield _build_sequence_batch(ids, ends, doc_ids, length)


def _build_sequence_batch(
    ids: np.ndarray, ends: np.ndarray, doc_ids: pa.Array, length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % length))
    mask = np.pad(np.ones(len(ids), bool), (0, len(padded) - len(ids)))
    offsets = np.searchsorted(ends, np.arange(0, len(padded) + 1, length), side="right")
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
        "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
        "doc_ends": pa.ListArray.from_arrays(
            offsets, ((ends - 1) % length + 1).astype(np.int32)
        ),
    }
    return pa.record_batch(columns)


def _read_files(folder_uri: str, batches: Batches) -> Batches:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with open_file(f"{folder_uri}/{entry['file']}") as stream:
            yield from _reassemble_documents(iter(pa.ipc.open_stream(stream)), entry)


def _reassemble_documents(
    sequence_batches: Iterator[pa.RecordBatch], entry: dict
) -> Batches:
    """Reassemble the documents in one file. A document may span any number of batches."""
    start = entry["first_token"]
    remainder = np.empty(0, np.uint16)
    for batch in sequence_batches:
        length = batch["input_ids"].type.list_size
        doc_ends = batch["doc_ends"]
        ends = (
            len(remainder)
            + doc_ends.value_parent_indices().to_numpy() * length
            + doc_ends.flatten().to_numpy()
        )
        unpadded_ids = batch["input_ids"].flatten()[
            : batch["attention_mask"].flatten().true_count
        ]
        complete_ids, remainder = np.split(
            np.append(remainder, unpadded_ids.to_numpy()), [ends.max(initial=0)]
        )
        columns = {
            "doc_id": batch["doc_ids"].flatten(),
            "start": start + np.append(0, ends)[:-1],
        }
        yield pa.record_batch(
            columns | {"token_ids": pack_token_ids(complete_ids, ends)}
        )
        start += len(complete_ids)
    if start != entry["first_token"] + entry["tokens"]:
        raise ValueError(
            f"{entry['file']} does not hold the {entry['tokens']} ids that its manifest lists"
        )
