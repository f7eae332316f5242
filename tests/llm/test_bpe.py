"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import hashlib
import struct
import sys
import unicodedata

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings, strategies

from starmart.llm.bpe import bpe_round_trip, encode, with_decoded_bytes, with_token_ids
from starmart.llm.vocabulary import Vocabulary
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    build_reference_encoder,
    odd_rows,
    public_encoder,
    get_preserved_columns,
    vocabulary,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    read_table_as_dicts,
)

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@settings(deadline=None)
@given(strategies.lists(EDGE_CASE_TEXTS, max_size=8))
def test_token_ids_match_tiktoken(texts):
    ids = encode(vocabulary(), pa.array(texts, pa.string()))
    assert ids.to_pylist() == [public_encoder().encode_ordinary(text) for text in texts]


@settings(deadline=None, max_examples=200)
@given(
    strategies.lists(
        strategies.text("ab", min_size=2, max_size=5), unique=True, max_size=20
    ),
    strategies.lists(strategies.text("ab", max_size=30), min_size=1, max_size=8),
)
def test_handles_arbitrary_rank_order_and_overlapping_pairs(tokens, texts):
    ranks = {
        token: n for n, token in enumerate([*SINGLE_BYTES, *map(str.encode, tokens)])
    }
    expected = list(map(build_reference_encoder(ranks).encode_ordinary, texts))
    assert encode(Vocabulary(ranks), pa.array(texts)).to_pylist() == expected


def test_recent_unicode_character_splits_match_tiktoken():
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", characters)
    recent_chars = [
        char for char in alphanumerics if unicodedata.ucd_3_2_0.category(char) == "Cn"
    ]
    # Each of these merges can only happen where a character continues the preceding pre-token.
    boundary_merges = [
        bytes([prev, lead]) for prev in b"a1!" for lead in range(0xC2, 0xF5)
    ]
    ranks = {token: n for n, token in enumerate([*SINGLE_BYTES, *boundary_merges])}
    texts = [f"a{char} 1{char} !{char}" for char in recent_chars]
    expected = map(build_reference_encoder(ranks).encode_ordinary, texts)
    ids = encode(Vocabulary(ranks), pa.array(texts)).to_pylist()
    assert not [
        text
        for text, actual_ids, expected_ids in zip(texts, ids, expected)
        if actual_ids != expected_ids
    ][:3]


def test_encodes_long_runs_of_one_character():
    texts = [character * 20_001 for character in "a= \n7语"]
    expected = [public_encoder().encode_ordinary(text) for text in texts]
    assert encode(vocabulary(), pa.array(texts)).to_pylist() == expected


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_edge_case_rows_round_trip_without_shuffle(spark):
    encoded = with_token_ids(create_documents_df(spark, odd_rows()), vocabulary())
    result = with_decoded_bytes(encoded, vocabulary()).select(
        "doc_id", "token_ids", "decoded"
    )
    texts = [(doc_id, text or "") for doc_id, text in odd_rows()]
    tokenize = public_encoder().encode_ordinary
    assert_same_rows(
        result, [(doc_id, tokenize(text), text.encode()) for doc_id, text in texts]
    )
    assert "Exchange" not in get_physical_plan(result)
    assert get_physical_plan(result).count("run(") == 2
    assert get_preserved_columns(encoded) == set(CONFLICTING_COLUMNS) - {"token_ids"}
    assert with_token_ids(create_documents_df(spark, []), vocabulary()).collect() == []


def test_invalid_token_ids_decode_to_null(spark):
    lead_byte_id = public_encoder().encode_single_token(b"\xc3")
    id_lists = [None, [None], [-1], [10**6], [], [lead_byte_id]]
    decoded = with_decoded_bytes(
        create_df(spark, "token_ids array<int>", zip(id_lists)), vocabulary()
    )
    assert [value for _, value in collect_rows(decoded)] == [
        None,
        None,
        None,
        None,
        b"",
        b"\xc3",
    ]


def test_sample_corpus_checksums_match_reference(spark, sample_dir):
    def build_expected_row(row: dict) -> tuple:
        ids = public_encoder().encode_ordinary(row["text"])
        contents = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(part).hexdigest() for part in contents),
        )

    rows = read_table_as_dicts(sample_dir, "documents")
    assert_same_rows(bpe_round_trip(spark, sample_dir), map(build_expected_row, rows))
