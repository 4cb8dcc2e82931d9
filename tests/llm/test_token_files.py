"""Test that token IDs match the reference tokenizer and round-trip through Arrow stream files."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings

from tests.helpers import sort_rows, collect_sorted, read_capture_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    token_checksum,
    documents,
    unpack_token_ids,
    reference_token_ids,
    with_conflicting_columns,
)
from wordtide.llm import plans, tokens
from wordtide.llm.recipe import word_encoding
from wordtide.llm.token_files import TokenFile, read_token_files, write_token_files
from wordtide.llm.tokens import Encoding
from wordtide.session import settings

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\f\r\x1c\x85\xa0　́ͅ'\".Σςİ7é",
    "'s",
    "<|endoftext|>",
    "word",
    "  ",
]
TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(EDGE_CASE_FRAGMENTS) | strategies.text(max_size=3)
).map("".join)


@given(strategies.lists(TEXT_STRATEGY, max_size=4))
@hypothesis_settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    ids, end_offsets = word_encoding().encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, end_offsets)[:-1]] == [
        reference_token_ids(word_encoding(), text) for text in texts
    ]


def test_encodes_words_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 0)
    for text in ("unheardof words", "unheardof again"):
        assert word_encoding().encode(pa.array([text]))[
            0
        ].tolist() == reference_token_ids(word_encoding(), text)


def test_per_word_encoding_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="does not ignore spacing"):
        Encoding.named("byte_bpe_50k.json", 50256, ignores_spacing=True).encode(
            pa.array(["a b"])
        )


def test_plan_matches_reference_tokenizer(spark, small_capture):
    tokenized_docs = sorted(
        (row.doc_id, reference_token_ids(word_encoding(), row.text))
        for row in read_capture_rows(small_capture, "documents")
    )
    offsets = accumulate((len(ids) for _, ids in tokenized_docs), initial=0)
    expected = [
        (doc_id, start, len(ids), token_checksum(ids))
        for (doc_id, ids), start in zip(tokenized_docs, offsets)
    ]
    assert collect_sorted(plans.token_id_files(spark, small_capture)) == expected


@pytest.mark.parametrize(
    ("file_name", "end_id", "ignores_spacing", "length", "id_type"),
    [
        ("word_bpe_49k.json", 1, True, 7, pa.uint16()),
        ("byte_bpe_50k.json", 70_000, False, 2048, pa.uint32()),
    ],
)
def test_edge_case_rows_round_trip(
    spark, tmp_path, file_name, end_id, ignores_spacing, length, id_type
):
    encoding = Encoding.named(file_name, end_id, ignores_spacing)
    output_dir = tmp_path / "token files"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = collect_sorted(
            write_token_files(
                with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
                str(output_dir),
                encoding,
                length,
            )
        )
    actual = collect_sorted(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "token_ids"
    )
    expected = sort_rows(
        (doc_id, reference_token_ids(encoding, text))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert (
        sort_rows((doc_id, unpack_token_ids(ids)) for _, doc_id, ids in actual)
        == expected
    )
    assert [row[1] for row in actual] == sorted(
        (row[0] for row in EDGE_CASE_ROWS), key=lambda n: (n is None, n)
    )
    assert [row[0] for row in actual] == [
        0,
        *accumulate(len(row[2]) // 4 for row in actual[:-1]),
    ]

    assert len(manifest) > 1
    all_tokens = [token for row in actual for token in unpack_token_ids(row[2])]
    for name, num_sequences, num_tokens, token_offset in manifest:
        assert pa.ipc.open_stream(output_dir / name).schema.field(
            "input_ids"
        ).type == pa.list_(id_type, length)
        token_file = TokenFile(str(output_dir / name))
        assert len(token_file) == num_sequences == -(-num_tokens // length)
        for index in (0, num_sequences // 2, num_sequences - 1):
            ids, mask = token_file[index]
            assert len(ids) == len(mask) == length and not ids.flags.owndata
            assert (
                ids[mask.to_pylist()].tolist()
                == all_tokens[token_offset : token_offset + num_tokens][
                    index * length :
                ][:length]
            )


def test_document_can_span_multiple_record_batches(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "a"), (2, "b " * 2_200_000), (3, "c")]),
        str(tmp_path),
        word_encoding(),
    )
    actual = collect_sorted(read_token_files(spark, str(tmp_path)))
    assert [row[:2] for row in actual] == [(1, 0), (2, 2), (3, 2_200_003)]
    assert unpack_token_ids(actual[1][2]) == reference_token_ids(word_encoding(), "b")[
        :1
    ] * 2_200_000 + [1]


def test_empty_input(spark, tmp_path):
    assert (
        collect_sorted(
            write_token_files(documents(spark, []), str(tmp_path), word_encoding())
        )
        == []
    )
    assert collect_sorted(read_token_files(spark, str(tmp_path))) == []
