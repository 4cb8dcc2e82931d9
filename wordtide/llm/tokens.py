"""Tokenize texts using a vocabulary file from the ``tokenizers`` library.

Tables store each text's token ids as one binary value of little-endian unsigned 32-bit integers,
which ``numpy.frombuffer(value, "<u4")`` reads without copying.
"""

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from wordtide.llm.tasks import concat_int_arrays, map_texts

ID_BYTES = 4
SLICE_BYTES = 8 << 20
# Memory budget per Python worker for caching the token ids of words.
MEMO_BYTES = 96 << 20
WORDS_PER_CALL = 4096

_SPACING_PROBE = " One  two's\tthree,\n4 é "


@dataclass(frozen=True)
class Encoding:
    """A vocabulary file readable by all executors, and the EOS token id appended to each document.

    ``ignores_spacing`` declares that the tokenizer drops whitespace, so a text can be tokenized word
    by word. Each distinct word is then encoded only once, which is several times faster.
    """

    path: str
    end_id: int
    ignores_spacing: bool = False

    @classmethod
    def named(
        cls, file_name: str, end_id: int, ignores_spacing: bool = False
    ) -> "Encoding":
        """Create an encoding from a file in the folder set by the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            os.path.join(os.environ["TOKENIZER_DIR"], file_name),
            end_id,
            ignores_spacing,
        )

    @property
    def greatest_id(self) -> int:
        return max(
            self.end_id, _get_encoder(self.path, self.ignores_spacing).greatest_id
        )

    def token_ids(self, text: Column) -> Column:
        """Tokenize a text column and append the EOS token. A null text produces only the EOS token."""
        return map_texts(
            text,
            lambda texts: pack_token_ids(*self.encode(texts)),
            "binary",
            SLICE_BYTES,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with EOS after each text, and each text's end offset."""
        ids, ends = _get_encoder(self.path, self.ignores_spacing).encode(texts)
        return np.insert(ids, ends, self.end_id), ends + np.arange(1, len(ends) + 1)


def pack_token_ids(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Serialize token ids to the binary table format, one value per end offset."""
    offsets = pa.array(np.append(0, ends) * ID_BYTES).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids.astype("<u4"))]
    )


class _TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.greatest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.array(self._ids(text), np.int64) for text in texts.to_pylist()]
        return concat_int_arrays(encoded), np.cumsum(
            [len(ids) for ids in encoded], dtype=np.int64
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class _CachingWordEncoder(_TextEncoder):
    """Encoder that caches token ids per word and tokenizes only the cache misses."""

    def __init__(self, path: str):
        super().__init__(path)
        self._memo = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.uint32())}
        ).empty_table()
        if self.encode(pa.array([_SPACING_PROBE]))[0].tolist() != self._ids(
            _SPACING_PROBE
        ):
            raise ValueError(f"the tokenizer {path} does not ignore spacing")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        text_ends = np.cumsum(words.value_lengths().to_numpy(), dtype=np.int64)
        return ids_per_word.flatten().to_numpy(), ids_per_word.offsets.to_numpy()[
            text_ends
        ].astype(np.int64)

    def _look_up(self, unique_words: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._memo["word"], value_set=unique_words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(unique_words)), hits)
        new_entries = pa.table(
            {
                "word": unique_words.take(misses),
                "ids": self._encode_words(unique_words.take(misses)),
            }
        )
        id_chunks = [
            *self._memo["ids"].filter(positions.is_valid()).chunks,
            *new_entries["ids"].chunks,
        ]
        if self._memo.nbytes + new_entries.nbytes <= MEMO_BYTES:
            self._memo = pa.concat_tables([self._memo, new_entries]).combine_chunks()
        return pa.concat_arrays(id_chunks).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, counts = [], []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = (
                words[start : start + WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int64))
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        offsets = np.append(0, np.cumsum(concat_int_arrays(counts)))
        return pa.ListArray.from_arrays(
            offsets, concat_int_arrays(ids).astype(np.uint32)
        )


@lru_cache(maxsize=2)
def _get_encoder(path: str, ignores_spacing: bool) -> _TextEncoder:
    return _CachingWordEncoder(path) if ignores_spacing else _TextEncoder(path)
