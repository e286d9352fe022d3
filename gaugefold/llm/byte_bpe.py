"""Byte-level BPE tokenization using a SentencePiece model built directly from a rank file.

Each byte maps to one character, each token becomes a piece scored by its negated rank, and
normalisation is disabled. SentencePiece merges the highest-scoring adjacent pair first, which is
equivalent to merging by rank. No training is required.
"""

import base64
import os
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from gaugefold.llm.documents import map_slices, text_bytes, iter_column_values

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRE_TOKEN = regex.compile(SPLIT_PATTERN)
_LETTER_OR_DIGIT = regex.compile(r"[\p{L}\p{N}]")

# Map byte b to code point U+0100 + b, which has no special meaning in SentencePiece.
_CODEPOINT_OFFSET = 0x100
_BYTE_TO_CODEPOINT = {byte: _CODEPOINT_OFFSET + byte for byte in range(256)}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}

# Bytes of text encoded per batch. Each distinct word in a batch is split and merged only once.
ENCODE_BATCH_BYTES = 24 << 20
_WORDS_PER_BATCH = 500
_PRE_TOKENS_PER_CALL = 64

# Field numbers and enum values of SentencePiece's ModelProto and its nested messages.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE = 3
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2


def _encode_varint(value: int) -> bytes:
    if value < 0x80:
        return bytes([value])
    return bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)


def serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise rank-ordered tokens as a SentencePiece BPE model, using ranks as piece ids."""
    pieces = [
        _encode_protobuf_field(_PIECE, _token_to_piece(token).encode())
        + _encode_protobuf_field(_SCORE, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    # The format requires an <unk> piece. Input text never maps to it, since every byte has a token.
    pieces.append(
        _encode_protobuf_field(_PIECE, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN_PIECE)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    normalizer = _encode_protobuf_field(_NAME, b"identity") + b"".join(
        _encode_protobuf_field(flag, 0) for flag in disabled_flags
    )
    return (
        b"".join(_encode_protobuf_field(_PIECES, piece) for piece in pieces)
        + _encode_protobuf_field(
            _TRAINER_SPEC, _encode_protobuf_field(_MODEL_TYPE, _BPE_MODEL)
        )
        + _encode_protobuf_field(_NORMALIZER_SPEC, normalizer)
    )


def _to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based value offsets of an Arrow binary array."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space adjacent to visible ASCII, which always starts a pre-token."""
    data, offsets = _to_buffers(texts)
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_boundary = np.append((data == 0x20) & (is_visible[:-2] | is_visible[2:]), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets), _from_buffers(data, boundaries)
    )


@lru_cache(1 << 16)
def _is_unassigned_in_arrow(character: str) -> bool:
    """Return whether a character is a letter or digit in ``regex`` but unassigned in Arrow.

    Arrow uses the same Unicode version as tiktoken, while ``regex`` uses a newer one.
    """
    return (
        bool(_LETTER_OR_DIGIT.match(character))
        and not pc.utf8_is_printable(character).as_py()
    )


def _regex_split(words: list[str]) -> list[list[str]]:
    """Split each word with ``SPLIT_PATTERN``, treating unassigned characters as symbols."""
    replacements = {
        ord(character): "?"
        for character in filter(_is_unassigned_in_arrow, set("".join(words)))
    }
    if not replacements:
        return list(map(_PRE_TOKEN.findall, words))
    return [
        [
            word[match.start() : match.end()]
            for match in _PRE_TOKEN.finditer(word.translate(replacements))
        ]
        for word in words
    ]


def _pre_tokenize(words: pa.Array) -> pa.ListArray:
    """Split each word into pre-tokens, in small batches to limit Python objects in memory."""

    def pre_tokenize_batch(start: int) -> pa.ListArray:
        batch = iter_column_values(words[start : start + _WORDS_PER_BATCH])
        return pa.array(
            _regex_split([w.decode("utf-8", "replace") for w in batch]),
            pa.list_(pa.binary()),
        )

    return pa.concat_arrays(
        list(map(pre_tokenize_batch, range(0, len(words) + 1, _WORDS_PER_BATCH)))
    )


def _encode_and_concat(
    parts: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct part once, then concatenate the token ids for each list of parts."""
    dictionary_array = parts.values.dictionary_encode()
    ids = encode(dictionary_array.dictionary).take(dictionary_array.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


@dataclass
class Tokenizer:
    """A byte-level BPE tokenizer backed by a serialised model, with token ids below ``size``."""

    model: bytes
    size: int

    @classmethod
    def from_rank_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a file with one base64 token and rank per line, by default from TOKENIZER_DIR."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
        tokens = [tokens_by_rank.get(rank) for rank in range(len(tokens_by_rank))]
        if not all(tokens) or sum(len(token) == 1 for token in set(tokens)) < 256:
            raise ValueError(
                f"{file} must rank all bytes and other tokens from 0, without gaps."
            )
        return cls(serialize_model(tokens), len(tokens))

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling; each task builds its own processor."""
        return {"model": self.model, "size": self.size}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 texts, treating special tokens as plain text and invalid bytes as U+FFFD."""
        words = _split_words(texts.cast(pa.binary()))
        ids = _encode_and_concat(
            words,
            lambda unique_words: _encode_and_concat(
                _pre_tokenize(unique_words), self._merge
            ),
        )
        pa.default_memory_pool().release_unused()
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. An unknown id raises IndexError."""
        data, token_offsets = _to_buffers(self._tokens.take(ids.flatten()))
        list_offsets = ids.offsets.to_numpy()
        return _from_buffers(data, token_offsets[list_offsets - list_offsets[0]])

    def _merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        # Batch pre-tokens, ending each with an out-of-vocabulary delimiter that merges cannot cross.
        data, offsets = _to_buffers(pre_tokens)
        codepoints = np.insert(
            data.astype("<u2") + _CODEPOINT_OFFSET, offsets[1:], ord("|")
        )
        text = codepoints.tobytes().decode("utf-16-le")
        batch_starts = (offsets + np.arange(len(offsets)))[
            ::_PRE_TOKENS_PER_CALL
        ].tolist()
        encoded_batches = (
            self._processor.encode(text[start:stop])
            for start, stop in pairwise([*batch_starts, len(text)])
        )
        ids = np.fromiter(chain.from_iterable(encoded_batches), np.int32)
        end_offsets = np.flatnonzero(ids == self.size) - np.arange(len(pre_tokens))
        merged_ids = pa.ListArray.from_arrays(
            np.append(0, end_offsets), ids[ids != self.size]
        )
        # A pre-token in the vocabulary maps to a single id, even if merging would not produce it.
        vocab_ids = pc.index_in(pre_tokens, self._tokens)
        single_token_ids = pa.ListArray.from_arrays(np.arange(len(offsets)), vocab_ids)
        return pc.if_else(vocab_ids.is_valid(), single_token_ids, merged_ids)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _tokens(self) -> pa.Array:
        pieces = self._processor.id_to_piece(list(range(self.size)))
        return pa.array(
            [piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1") for piece in pieces]
        )


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, *, decode: bool = False
) -> DataFrame:
    """Tokenize each row and return ``doc_id`` and ``token_ids``, without a shuffle.

    If ``decode`` is set, the same pass decodes the ids back to bytes in a ``decoded`` column. Texts
    are never truncated, and null or empty texts produce no tokens. Rows with null or duplicate ids
    are encoded normally, extra columns are ignored, and empty input produces empty output.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)] if decode else [ids]

    schema = (
        "token_ids array<int>, decoded binary" if decode else "token_ids array<int>"
    )
    return map_slices(
        docs.select("doc_id", text_bytes()), encode_batch, schema, ENCODE_BATCH_BYTES
    )


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a new or replaced ``decoded`` column; null arrays become empty bytes."""
    ids = coalesce(col("token_ids").cast("array<int>"), array()).alias("data")
    packed_df = encoded_df.drop("decoded").select(F.struct("*").alias("row"), ids)
    decoded_df = map_slices(
        packed_df, lambda data: [tokenizer.decode(data)], "decoded binary"
    )
    return decoded_df.select("row.*", "decoded")
