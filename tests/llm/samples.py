"""Sample data and helpers for testing the corpus operators. All texts, insults and labels are synthetic."""

import random
import re
import zlib
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from wordtide.llm.tokens import Encoding

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row copies score label size weight epoch fingerprint component_id group kept n_words failure_bits "
    "length start piece piece_id ids token_ids offset address payload header vector digest node file term "
    "license directory tie origin"
).split() + ["with.dot", "with space"]

SYLLABLES = "ka lo mi ren su ta vo ne ber gi pa dor el fu ish on".split()
INSULTS = ("numbskull", "dunderhead", "nincompoop")


def generate_prose(seed: int, num_words: int = 80) -> str:
    """Generate sentences of synthetic words, with a few frequent words and many rare ones."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(4, 12))
        words = (
            "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3])))
            for _ in range(sentence_length)
        )
        sentences.append(" ".join(words).capitalize() + "." + rng.choice("   \n"))
        num_words -= sentence_length
    return "".join(sentences).strip()


LONG_TEXT = generate_prose(99, 120_000)

EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\n\x0b\f\r", None),
    (4, "one", "web"),
    (5, "Two WORDS", ""),
    (
        6,
        "É İ \N{KELVIN SIGN} a\N{NO-BREAK SPACE}b\x85c \x1c \x00 \U0001f600 é ́x <|endoftext|>",
        "é",
    ),
    (7, 'He said "no" twice.\r\nHe said "no" twice.\r\n\n#1 & $2 | 3% <b>*</b>', "web"),
    (8, generate_prose(8), "books"),
    (8, generate_prose(8), "books"),
    (8, generate_prose(9), "books"),
    (9, generate_prose(8), None),
    (None, generate_prose(8), "books"),
    (None, generate_prose(10), None),
    (None, None, None),
    (-(2**63), generate_prose(11), "web"),
    (2**63 - 1, LONG_TEXT, "books"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that expose name collisions and quoting bugs in the operators."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` tuples. The source defaults to null."""
    return spark.createDataFrame([(*row, None)[:3] for row in rows], DOCUMENT_SCHEMA)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(encoding: Encoding, text: str | None) -> list[int]:
    """Encode the full text directly with the tokenizer and append the end token id."""
    return [
        *_tokenizer(encoding.path).encode(text or "", add_special_tokens=False).ids,
        encoding.end_id,
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def token_checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def reference_components(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    adjacency = adjacency | np.eye(len(adjacency), dtype=bool)
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = new_labels
    return labels


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)
