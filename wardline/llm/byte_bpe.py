"""Byte-level BPE tokenizer built from a token ranks file and backed by SentencePiece.

Rank-based BPE repeatedly merges the adjacent pair whose concatenation has the lowest rank. SentencePiece merges the
pair with the highest score, and both break ties by taking the leftmost. A model with one piece per token (one character
per byte), negated ranks as scores and normalization disabled therefore produces the same ids. The model is serialized
directly from the vocabulary, without training.
"""

import base64
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from wardline.errors import ConfigurationError
from wardline.llm import ragged
from wardline.llm.corpus import add_derived_columns
from wardline.llm.piece_cache import EncodingCache
from wardline.llm.pretokens import PreTokenizer
from wardline.llm.vocabularies import tokenizer_input
from wardline.llm.words import Bytes
from wardline.llm.workers import make_arrow_udf

# Map byte b to code point U+0100 + b, because SentencePiece treats whitespace and NUL specially.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}


def encode_texts(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Add ``token_ids`` by encoding the full text with a ``.tiktoken`` ranks file, one pre-token at a time.

    No special tokens are used. Null or empty text yields an empty array. Rows are encoded independently, regardless of
    id. Other columns pass through unchanged, and empty input produces empty output.
    """
    codec = docs.sparkSession.sparkContext.broadcast(ByteBpe(ranks_path))
    encode_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: codec.value.encode(texts), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(tokenizer_input()))


def decode_ids(df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Add ``decoded`` by decoding ``token_ids`` to bytes. A slice of a text's ids may end mid-character.

    A null array is treated as empty. An array with a null or unknown id decodes to null. Other columns pass through.
    """
    codec = df.sparkSession.sparkContext.broadcast(ByteBpe(ranks_path))
    decode_udf = make_arrow_udf(
        df.sparkSession, lambda ids: codec.value.decode(ids), "binary"
    )
    return df.withColumn("decoded", decode_udf(col("token_ids")))


def round_trip(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Encode as in ``encode_texts`` and decode in a single UDF, using one Python worker per task instead of two.

    Adds ``packed_ids``, the ids as little-endian unsigned 32-bit integers, and the bytes ``decoded`` from them.
    """
    codec = docs.sparkSession.sparkContext.broadcast(ByteBpe(ranks_path))

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        id_lists = codec.value.encode(texts)
        return ragged.to_struct(
            packed_ids=pack_ids(id_lists), decoded=codec.value.decode(id_lists)
        )

    result = make_arrow_udf(
        docs.sparkSession, encode_and_decode, "packed_ids binary, decoded binary"
    )(tokenizer_input())
    return add_derived_columns(
        docs,
        result,
        lambda value: {name: value[name] for name in ("packed_ids", "decoded")},
    )


def pack_ids(id_lists: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of ids as little-endian unsigned 32-bit integers."""
    ids, offsets = ragged.from_list_array(id_lists)
    return (
        Bytes(ids.to_numpy().astype("<u4").tobytes(), 4 * offsets)
        .to_arrow()
        .cast(pa.binary())
    )


class ByteBpe:
    """BPE encoder and decoder for Arrow arrays. The model is sent to workers serialized and loaded there lazily."""

    def __init__(self, ranks_path: str | Path) -> None:
        self.model = serialize_model(read_ranks(ranks_path))
        self._pretokenizer = PreTokenizer()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pretokens, offsets = self._pretokenizer.split(texts)
        return ragged.to_list_array(*self._cache.encode(pretokens.to_arrow(), offsets))

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        values, offsets = ragged.from_list_array(id_lists)
        ids = values.fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self._tokens))
        tokens = Bytes.of(self._tokens.take(np.where(is_unknown, 0, ids)))
        decoded = (
            Bytes(tokens.data, tokens.offsets[offsets]).to_arrow().cast(pa.binary())
        )
        return decoded.take(
            pa.array(
                np.arange(len(decoded)),
                mask=ragged.segment_sums(is_unknown, offsets) > 0,
            )
        )

    def _encode_pretokens(self, pretokens: list[bytes]) -> list[list[int]]:
        pieces = [
            pretoken.decode("latin-1").translate(_BYTE_TO_CHAR)
            for pretoken in pretokens
        ]
        merged_ids = self._processor.encode(pieces, num_threads=1)
        unk_id = self._processor.unk_id()
        # A pre-token found in the vocabulary is encoded as one token, even if no sequence of merges produces it.
        vocab_ids = self._processor.piece_to_id(pieces)
        return [
            ids if vocab_id == unk_id else [vocab_id]
            for vocab_id, ids in zip(vocab_ids, merged_ids)
        ]

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _cache(self) -> EncodingCache:
        return EncodingCache(self._encode_pretokens)

    @cached_property
    def _tokens(self) -> pa.LargeBinaryArray:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return pa.array(
            [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces],
            pa.large_binary(),
        )


def read_ranks(path: str | Path) -> list[bytes]:
    """Read a file with one Base64 token and its rank per line, and return the tokens sorted by rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
    tokens = [token for _, token in ranked]
    if [rank for rank, _ in ranked] != list(range(len(tokens))) or sum(
        len(token) == 1 for token in set(tokens)
    ) < 256:
        raise ConfigurationError(
            f"{path} must rank its tokens from 0 without gaps, and hold every single byte."
        )
    return tokens


def serialize_model(tokens: list[bytes]) -> bytes:
    """Serialize a SentencePiece ``ModelProto`` with ranks as token ids. The required unknown piece comes last."""
    # Field numbers and enum values from the SentencePiece protobuf schema.
    pieces, trainer_spec, normalizer_spec = 1, 2, 3
    piece, score, piece_type, unknown = 1, 2, 3, 2
    model_type = 3
    bpe = 2
    unk_id = 40
    bos_id = 41
    eos_id = 42
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    entries = [
        {
            piece: token.decode("latin-1").translate(_BYTE_TO_CHAR).encode(),
            score: -float(rank),
        }
        for rank, token in enumerate(tokens)
    ]
    entries.append({piece: b"<unk>", piece_type: unknown})
    trainer = _encode_protobuf_message(
        {model_type: bpe, unk_id: len(tokens), bos_id: -1, eos_id: -1}
    )
    normalizer = _encode_protobuf_message(
        {
            name: b"identity",
            add_dummy_prefix: 0,
            remove_extra_whitespaces: 0,
            escape_whitespaces: 0,
        }
    )
    vocabulary = b"".join(
        _encode_protobuf_message({pieces: _encode_protobuf_message(entry)})
        for entry in entries
    )
    return vocabulary + _encode_protobuf_message(
        {trainer_spec: trainer, normalizer_spec: normalizer}
    )


def _encode_protobuf_message(fields: dict[int, int | float | bytes]) -> bytes:
    """Encode fields in the Protocol Buffers wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(field_number << 3), _encode_varint(value % 2**64)]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
