"""Byte-level BPE encoding and decoding, using a SentencePiece model built from a rank file.

Each byte maps to one character, and each token becomes a piece scored by its negative rank. With
normalisation disabled, SentencePiece merges the lowest rank first, leftmost on ties, which matches
the rank file's merge order. No training is involved.
"""

import base64
import codecs
import os
import struct
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from sentencepiece import SentencePieceProcessor

from bonusgrid.llm.arrays import (
    binary_array,
    to_byte_strings,
    list_array,
    counts_to_offsets,
    rechunk_arrays,
)
from bonusgrid.llm.columns import with_fields

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenisation pattern for GPT-2 style vocabularies. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_BYTES_PER_BATCH = 2 << 20
PRE_TOKENS_PER_CALL = 32
TOKEN_ID = np.dtype("<u4")

_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
# Lookup table for the UTF-8 lead bytes of Unicode whitespace characters.
_MAY_BE_SPACE = bytes(byte in b"\t\n\v\f\r \xc2\xe1\xe2\xe3" for byte in range(256))
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
# This byte never occurs in valid UTF-8, so it is a safe pre-token separator.
_SEPARATOR_BYTE = b"\xff"


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read a rank file's tokens in rank order, by default from `TOKENIZER_DIR`.

    The file is read only on the driver.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
    lines = (line.split() for line in file.read_bytes().splitlines() if line)
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    single_bytes = {token for token in tokens.values() if len(token) == 1}
    if sorted(tokens) != list(range(len(tokens))) or len(single_bytes) != 256:
        raise ValueError(f"{file} needs ranks without gaps and a token for every byte")
    return [tokens[rank] for rank in range(len(tokens))]


def serialise_model(vocabulary: Sequence[bytes]) -> bytes:
    """Serialise `vocabulary` as a SentencePiece `ModelProto`, using ranks as piece ids."""
    # Field numbers and enum values come from sentencepiece_model.proto.
    pieces = [
        _encode_field(1, token.decode("latin-1").translate(_BYTE_TO_CHAR).encode())
        + _encode_field(2, float(-rank))
        for rank, token in enumerate(vocabulary)
    ]
    unknown_piece = _encode_field(1, b"<unk>") + _encode_field(3, 2)
    trainer_spec = _encode_field(3, 2)
    # Disable the dummy prefix, whitespace collapsing and whitespace escaping.
    normaliser_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    piece_fields = b"".join(
        _encode_field(1, piece) for piece in [*pieces, unknown_piece]
    )
    return (
        piece_fields
        + _encode_field(2, trainer_spec)
        + _encode_field(3, normaliser_spec)
    )


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Tokenise `text`, adding `tokens` (ids packed as little-endian uint32) and `n_tokens`.

    This is the layout trainers use to memory-map token files. Special token strings are encoded as
    ordinary text. Null or empty text produces no tokens. Each row is encoded in full and
    independently, so document ids may be null or duplicated. Existing output columns are replaced,
    and all others pass through. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("binary")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        for texts in rechunk_arrays(batches, TEXT_BYTES_PER_BATCH):
            yield _encode_texts(processor, texts)

    return _with_token_count(docs.withColumn("tokens", encode_udf("text")))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode `tokens` to bytes, adding or replacing `decoded`. Null tokens decode to empty bytes.

    An out-of-vocabulary id raises an error.
    """
    broadcast_table = encoded.sparkSession.sparkContext.broadcast(
        _build_decode_table(model)
    )

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in rechunk_arrays(batches):
            yield _decode_tokens(broadcast_table.value, tokens)

    return encoded.withColumn("decoded", decode_udf("tokens"))


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
    broadcast_tokeniser = docs.sparkSession.sparkContext.broadcast(
        (model, _build_decode_table(model))
    )

    @arrow_udf("tokens binary, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model_proto, decode_table = broadcast_tokeniser.value
        processor = SentencePieceProcessor(model_proto=model_proto)
        for texts in rechunk_arrays(batches, TEXT_BYTES_PER_BATCH):
            tokens = _encode_texts(processor, texts)
            columns = {
                "tokens": tokens,
                "decoded": _decode_tokens(decode_table, tokens),
            }
            yield pa.record_batch(columns).to_struct_array()

    return _with_token_count(with_fields(docs, round_trip_udf("text")))


def _with_token_count(encoded: DataFrame) -> DataFrame:
    count = octet_length("tokens") / TOKEN_ID.itemsize
    return encoded.withColumn("n_tokens", count.cast("long"))


def _build_decode_table(model: bytes) -> pa.Array:
    """Build a lookup table from token id to bytes by reversing the byte-to-character mapping."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    return pa.array([bytes(map(_BYTE_TO_CHAR.index, piece)) for piece in pieces])


def _decode_tokens(decode_table: pa.Array, tokens: pa.Array) -> pa.Array:
    packed = to_byte_strings(tokens)
    counts = [len(ids) // TOKEN_ID.itemsize for ids in packed]
    return _concat_pieces(
        counts, decode_table.take(np.frombuffer(b"".join(packed), TOKEN_ID))
    )


def _encode_texts(processor: SentencePieceProcessor, texts: pa.Array) -> pa.Array:
    """Encode texts as packed token ids, deduplicating chunks so each is tokenised only once."""
    counts, chunks = _split_into_chunks(to_byte_strings(texts))
    dict_encoded = chunks.dictionary_encode()
    pre_tokens = _pre_tokenise(dict_encoded.dictionary)
    tokens = _encode_pre_tokens(processor, pre_tokens.flatten())
    chunk_tokens = _concat_pieces(pre_tokens.value_lengths().to_numpy(), tokens)
    return _concat_pieces(counts, chunk_tokens.take(dict_encoded.indices))


def _pre_tokenise(chunks: pa.Array) -> pa.ListArray:
    """Split chunks with `SPLIT_PATTERN`, using a fast path for the common single-word case."""
    is_word = pc.match_substring_regex(chunks.view(pa.string()), r"^ ?\pL+$")
    word_indices = np.flatnonzero(is_word)
    other_indices = np.flatnonzero(pc.invert(is_word))
    findall = regex.compile(SPLIT_PATTERN).findall
    other_matches = [
        findall(chunk.decode(errors="replace"))
        for chunk in chunks.take(other_indices).to_pylist()
    ]
    word_matches = list_array(
        np.ones(len(word_indices), int), chunks.take(word_indices)
    )
    pre_tokens = pa.concat_arrays(
        [word_matches, pa.array(other_matches, word_matches.type)]
    )
    return pre_tokens.take(
        np.argsort(np.concatenate([word_indices, other_indices]), kind="stable")
    )


def _encode_pre_tokens(
    processor: SentencePieceProcessor, pre_tokens: pa.Array
) -> pa.Array:
    """Encode each pre-token as packed token ids.

    Pre-tokens are encoded in batches, each followed by an out-of-vocabulary separator. The
    separator never merges and is encoded as the unknown piece, which marks the boundaries.
    """
    ids = array("I")
    charmap = _BYTE_TO_CHAR[:-1] + "|"
    batch_sizes = np.bincount(np.arange(len(pre_tokens)) // PRE_TOKENS_PER_CALL)
    for joined in pc.binary_join(
        list_array(batch_sizes, pre_tokens), _SEPARATOR_BYTE
    ).to_pylist():
        ids.extend(
            processor.encode(
                codecs.charmap_decode(joined + _SEPARATOR_BYTE, "strict", charmap)[0]
            )
        )
    ids = np.asarray(ids, TOKEN_ID)
    separator_indices = np.flatnonzero(ids == processor.unk_id())
    offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
    return binary_array(offsets * TOKEN_ID.itemsize, np.delete(ids, separator_indices))


def _split_into_chunks(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Return the chunk count per text and the chunks, which can be pre-tokenised independently.

    `SPLIT_PATTERN` always ends a match between an ASCII letter and an ASCII non-letter, and always
    starts one at the last space or newline before non-whitespace. That newline is its own match.
    """
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    is_letter = np.frombuffer(joined.translate(_IS_LETTER), bool)
    text_offsets = counts_to_offsets(list(map(len, texts)))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    before_non_space = (
        ~np.frombuffer(joined.translate(_MAY_BE_SPACE), bool)[1:] & ~is_boundary[1:-1]
    )
    is_last_newline = (data[:-1] == ord("\n")) & before_non_space
    is_boundary[1:-1] |= (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128) | is_last_newline
    )
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & before_non_space | is_last_newline
    chunk_offsets = np.flatnonzero(is_boundary)
    return np.diff(np.searchsorted(chunk_offsets, text_offsets)), binary_array(
        chunk_offsets, joined
    )


def _concat_pieces(counts: Sequence[int], pieces: pa.Array) -> pa.Array:
    return pc.binary_join(list_array(counts, pieces), b"")


def _encode_field(number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return _encode_varint(number << 3 | 2) + _encode_varint(len(value)) + value
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
