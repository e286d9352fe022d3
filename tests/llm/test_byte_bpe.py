"""Tests that the serialised BPE model matches tiktoken and round-trips text exactly."""

import base64

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugefold.llm.byte_bpe import (
    Tokenizer,
    decode_documents,
    encode_documents,
    serialize_model,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import EDGE_CASE_DOCS, documents, assert_rows_equal

BYTES = [bytes([byte]) for byte in range(256)]
EDGE_CASE_TEXT = st.text(
    " \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000'stlmdve.!|1²aZé\u0301漢😀▁", max_size=40
)


@settings(deadline=None, max_examples=150)
@given(st.lists(EDGE_CASE_TEXT | st.text(st.characters(codec="utf-8")), min_size=1))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, tiktoken_ids, texts):
    data = pa.array([b"sliced off", *map(str.encode, texts)])[1:]
    ids = tokenizer.encode(data)
    assert ids.to_pylist() == list(map(tiktoken_ids, texts))
    assert tokenizer.decode(ids).equals(data) and tokenizer.decode(ids[1:]).equals(
        data[1:]
    )


def test_pre_tokenization_matches_tiktoken_for_unicode_planes_0_to_3(
    tokenizer, tiktoken_ids
):
    # A contraction is one pre-token after a letter or digit; after a symbol, the apostrophe is
    # grouped with that symbol instead.
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    chunks = (
        code_points[start : start + 256] for start in range(0, len(code_points), 256)
    )
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in chunk) for chunk in chunks
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(tiktoken_ids, texts)
    )


def test_long_runs_merge_left_to_right(tokenizer, tiktoken_ids):
    texts = [unit * 1001 for unit in ("a", " ", "\n", "ab", "0", "=", "é", "😀")]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(tiktoken_ids, texts)
    )


def test_lowest_rank_merges_first_and_in_vocabulary_pre_token_is_not_split():
    tokens = [*BYTES, b"bc", b"ab", b"xyz"]
    ids = Tokenizer(serialize_model(tokens), len(tokens)).encode(
        pa.array(["abc", "xyz", "xyzz"])
    )
    assert ids.to_pylist() == [[ord("a"), 256], [258], list(b"xyzz")]


def test_handles_invalid_utf8_token_ids_and_rank_files(
    tokenizer, tiktoken_ids, tmp_path
):
    # The input is deliberately invalid UTF-8.
    assert tokenizer.encode(pa.array([b"a \xff b"])).to_pylist() == [
        tiktoken_ids("a \ufffd b")
    ]
    with pytest.raises(IndexError):
        tokenizer.decode(pa.array([[tokenizer.size]]))
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="all bytes"):
        Tokenizer.from_rank_file(tmp_path / "ranks")


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_edge_case_and_empty_tables_round_trip_without_shuffle(
    spark, tokenizer, tiktoken_ids, rows
):
    decoded = decode_documents(
        encode_documents(documents(spark, rows), tokenizer), tokenizer
    )
    assert_rows_equal(
        decoded,
        [(doc_id, tiktoken_ids(text), (text or "").encode()) for doc_id, text in rows],
    )
    assert "Exchange" not in get_physical_plan(decoded)


def test_decoding_preserves_other_columns_and_treats_null_ids_as_empty(
    spark, tokenizer
):
    schema = "token_ids array<long>, data string, decoded int"
    encoded = spark.createDataFrame([(None, "x", 1), ([0], "y", 2)], schema)
    assert_rows_equal(
        decode_documents(encoded, tokenizer), [(None, "x", b""), ([0], "y", b"!")]
    )
