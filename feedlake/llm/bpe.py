"""Byte-level BPE tokenizer backed by a SentencePiece model built directly from a rank file.

SentencePiece merges characters in descending score order. Mapping each byte to one character, using
the negated rank as the score and disabling normalisation reproduces the original tokenizer's merges.
"""

import base64
import struct
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedlake.llm.arrays import as_lists
from feedlake.llm.columns import map_text_blocks, with_fields

# Pre-tokenization pattern of the public 50k vocabularies. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, which tiktoken treats as symbols.
_NEWER_CHARACTERS = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4"
    "\ua7dd-\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010eee"
    "\U00011b0a\U00011db0-\U00011df1\U0001246f-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    "\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    "\U0002cea2-\U0002cead\U000323b0-\U0003fc3f]"
)

# Map byte b to code point U+0100 + b, a range with no special meaning in SentencePiece.
_BYTE_TO_UNICODE = {byte: 0x100 + byte for byte in range(256)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

_PRE_TOKEN_CACHE_SIZE = 500_000


def _to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_UNICODE)


def _to_bytes(piece: str) -> bytes:
    return piece.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits | 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece `ModelProto` with the tokens in order, followed by `<unk>`."""
    pieces_field = 1
    trainer_spec_field = 2
    normalizer_spec_field = 3
    piece_field = 1
    score_field = 2
    type_field = 3
    unknown_type = 2
    model_type_field, bpe_type = 3, 2
    name_field = 1
    dummy_prefix_field = 3
    remove_whitespace_field = 4
    escape_whitespace_field = 5

    entries = [
        _encode_field(piece_field, _to_piece(token).encode())
        + _encode_field(score_field, -float(rank))
        for token, rank in ranks.items()
    ]
    entries.append(
        _encode_field(piece_field, b"<unk>") + _encode_field(type_field, unknown_type)
    )
    normalizer = _encode_field(name_field, b"identity") + b"".join(
        _encode_field(flag_field, False)
        for flag_field in (
            dummy_prefix_field,
            remove_whitespace_field,
            escape_whitespace_field,
        )
    )
    specs = _encode_field(
        trainer_spec_field, _encode_field(model_type_field, bpe_type)
    ) + _encode_field(normalizer_spec_field, normalizer)
    return b"".join(_encode_field(pieces_field, entry) for entry in entries) + specs


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a `.tiktoken` file, which has one base64 token and rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Tokenizer:
    """Encodes and decodes batches of texts. Token ids are ranks; there are no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        ranks = {token: rank for token, rank in ranks.items() if token}
        self._model = serialise_model(ranks)
        self._ranks = list(ranks.values())
        self._splitter = regex.compile(split_pattern)
        self._packed: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        masked_texts = pc.replace_substring_regex(texts, _NEWER_CHARACTERS, "#")
        pre_tokenized = [*map(self._split, texts.to_pylist(), masked_texts.to_pylist())]
        if len(self._packed) > _PRE_TOKEN_CACHE_SIZE:
            self._packed.clear()
        self._merge(
            [
                pre_token
                for pre_token in set().union(*pre_tokenized)
                if pre_token not in self._packed
            ]
        )
        packed_ids = [
            b"".join(map(self._packed.__getitem__, pre_tokens))
            for pre_tokens in pre_tokenized
        ]
        lengths = np.fromiter(map(len, packed_ids), np.int64) // 4
        return as_lists(np.frombuffer(b"".join(packed_ids), "<i4"), lengths)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        lengths = token_ids.value_lengths().fill_null(0).to_numpy()
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        return pc.binary_join(as_lists(self._tokens.take(valid_ids), lengths), b"")

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        packed_ids = [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
        return pa.StructArray.from_arrays(
            [ids, pa.array(packed_ids, pa.binary()), self.decode(ids)],
            ["token_ids", "packed_ids", "decoded"],
        )

    def _split(self, text: str, masked_text: str) -> list[str]:
        if masked_text == text:
            return self._splitter.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._splitter.finditer(masked_text)
        ]

    def _merge(self, pre_tokens: list[str]) -> None:
        pieces = [_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        encoded = self._processor.encode(pieces, num_threads=1)
        for pre_token, piece, piece_ids in zip(
            pre_tokens, pieces, encoded, strict=True
        ):
            # A pre-token in the vocabulary encodes as one token, even if no merges produce it.
            piece_ids = [self._places[piece]] if piece in self._places else piece_ids
            self._packed[pre_token] = b"".join(
                map(self._packed_ranks.__getitem__, piece_ids)
            )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _places(self) -> dict[str, int]:
        piece_ids = list(range(len(self._ranks)))
        return dict(zip(self._processor.id_to_piece(piece_ids), piece_ids, strict=True))

    @cached_property
    def _packed_ranks(self) -> list[bytes]:
        return [rank.to_bytes(4, "little") for rank in self._ranks]

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = dict(
            zip(self._ranks, map(_to_bytes, self._places), strict=True)
        )
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    def __getstate__(self) -> dict:
        """Pickle only the model definition; executors rebuild the cached state from it."""
        state = {name: vars(self)[name] for name in ("_model", "_ranks", "_splitter")}
        return state | {"_packed": {}}


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a `token_ids` column without a shuffle. Null or empty text yields an empty array."""
    return docs.withColumn("token_ids", map_text_blocks(tokenizer.encode, "array<int>"))


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    A null array yields empty bytes, and an array with an out-of-vocabulary id yields null.
    """

    def decode_ids(token_ids: pa.Array) -> pa.Array:
        return tokenizer.decode(token_ids)

    return df.withColumn("decoded", F.arrow_udf(decode_ids, "binary")("token_ids"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, adding `token_ids`, `decoded` and `packed_ids`.

    `packed_ids` holds the ids as little-endian uint32 values, the format training jobs read.
    """
    schema = "token_ids array<int>, packed_ids binary, decoded binary"
    return with_fields(docs, map_text_blocks(tokenizer.round_trip, schema))
