"""Vectorized tokenization and word hashing for batches of texts, with no per-word Python loop."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"

# Lookup tables marking the UTF-8 bytes that are part of a word. The second also excludes ASCII punctuation.
NON_WHITESPACE_MASK = np.array([byte not in WHITESPACE_BYTES for byte in range(256)])
WORD_BYTE_MASK = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes. Note that ``split``, ``strip`` and ``lower`` on bytes are ASCII-only."""
    return texts.cast(pa.large_binary()).to_pylist()


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as word spans in a single buffer of newline-terminated texts."""

    data: np.ndarray
    text_starts: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_byte_mask: np.ndarray = NON_WHITESPACE_MASK
    ) -> "Words":
        encoded_texts = to_utf8_bytes(texts)
        data = np.frombuffer(b"\n".join([*encoded_texts, b"\n" * 8]), np.uint8)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded_texts)])
        boundaries = np.flatnonzero(np.diff(word_byte_mask[data], prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        row_indices = np.repeat(
            np.arange(len(encoded_texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        return cls(data, text_starts, row_indices, starts, ends)

    def per_text(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.bincount(self.rows, minlength=len(self.text_starts) - 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a feature hash for each span from its length and its first and last eight bytes."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = ends - starts
        prefixes = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        suffixes = windows[np.maximum(ends - 8, starts)] * (lengths > 8)
        return mix64(mix64(prefixes) + suffixes + lengths.astype(np.uint64))
