"""Byte-level BPE encoding and decoding through a sentencepiece model.

A rank file lists the byte strings of a vocabulary in merge order.
``sentencepiece_model`` writes the same vocabulary as a sentencepiece BPE
model: every byte becomes one character, a piece's score is its negative rank
(so the lowest rank merges first) and normalisation is the identity.  Texts
are split into pre-tokens, each of which is encoded on its own; decoding maps
ids back to their bytes.
"""

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tootlens.llm.memory import release_memory
from tootlens.llm.pretokens import IdMemo

#: Byte b is written as the character FIRST_CHAR + b: letters that no normaliser treats as space.
FIRST_CHAR = 0x100
BYTE_CHARS = {b: FIRST_CHAR + b for b in range(256)}


def read_ranks(vocabulary: bytes) -> list[bytes]:
    """Pieces of a rank file, by id."""
    ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, vocabulary.splitlines())}
    return [ranks[i] for i in range(len(ranks))]


def as_chars(piece: bytes) -> str:
    """A byte string with one character for each byte."""
    return piece.decode("latin-1").translate(BYTE_CHARS)


def _varint(value: int) -> bytes:
    out = bytearray()
    value &= 2**64 - 1
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field in the protocol-buffer wire format."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the positions in ``pieces``.

    Field numbers are those of the published model format: pieces 1 (text 1,
    score 2, kind 3), trainer settings 2 (model kind 3, size 4, ids of the
    unknown, start, end and padding pieces 40 to 43), normaliser 3 (name 1,
    dummy prefix 3, remove spaces 4, escape spaces 5).
    """
    normal, unknown, bpe = 1, 2, 2
    body = [
        _field(1, _field(1, as_chars(piece).encode()) + _field(2, -float(rank)) + _field(3, normal))
        for rank, piece in enumerate(pieces)
    ]
    body.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    size = len(pieces) + 1
    ids = _field(40, len(pieces)) + _field(41, -1) + _field(42, -1) + _field(43, -1)
    body.append(_field(2, _field(3, bpe) + _field(4, size) + ids))
    body.append(_field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)))
    return b"".join(body)


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, vocabulary: bytes):
        self.pieces = read_ranks(vocabulary)
        whole = {piece: struct.pack("<I", rank) for rank, piece in enumerate(self.pieces)}
        processor = sentencepiece.SentencePieceProcessor()
        processor.LoadFromSerializedProto(sentencepiece_model(self.pieces))

        def encode(piece: str) -> bytes:
            raw = piece.encode()
            # A pre-token that is itself in the vocabulary is one id, whatever its merges would give.
            return whole.get(raw) or np.array(processor.encode(as_chars(raw)), "<u4").tobytes()

        self.memo = IdMemo(encode)

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return self.memo.ids(text)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> ByteBpe:
    """The encoder of a rank file, kept for the life of a Python worker."""
    return ByteBpe(vocabulary)


def encode(text: Column, vocabulary: bytes) -> Column:
    """Ids of each text as one binary value, four bytes an id; null and empty texts have none."""

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = codec(vocabulary)
        for texts in batches:
            yield texts.map(bpe.encode)
        bpe.memo.clear()  # workers live on, and frequent pre-tokens are soon known again
        release_memory()

    return ids(text)


def decode(ids: Column, vocabulary: bytes) -> Column:
    """The bytes of each encoded text."""

    @F.pandas_udf("binary")
    def raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = codec(vocabulary)
        for values in batches:
            yield values.map(bpe.decode)

    return raw(ids)


def round_trip(text: Column, vocabulary: bytes) -> Column:
    """``ids`` of each text and the bytes they ``decoded`` to, both from one Python worker."""

    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = codec(vocabulary)
        for texts in batches:
            ids = texts.map(bpe.encode)
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(bpe.decode)})

    return both(text)


def encode_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (binary) of every document.

    Every row gives one row: repeated rows are encoded again, a null or empty
    text has no ids, and a null ``doc_id`` stays null.  Other columns are
    ignored.
    """
    encoded = docs.select("doc_id", encode(docs["text"], vocabulary).alias("ids"))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def round_trip_digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Per document the number of ids and SHA-256 digests of the ids and of the decoded bytes."""
    encoded = docs.select("doc_id", round_trip(docs["text"], vocabulary).alias("trip"))
    return encoded.select(
        "doc_id",
        (F.length("trip.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )
