"""Byte-level BPE through a sentencepiece model built from the vocabulary alone."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfold.llm.common import Memo, chunks

#: The pre-token pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Each byte as one letter from U+0100 on, which no rule of the model touches.
_LETTER = {byte: 0x100 + byte for byte in range(256)}
#: A byte that no UTF-8 text holds stands between pre-tokens, and becomes a space, which is unknown to the model.
_BETWEEN = b"\xff"
_LETTER_OR_SPACE = _LETTER | {0xFF: " "}
#: Chunks merged at once. The model's queue grows with what it is given, so more would take longer.
_AT_ONCE = 256
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2


def read_ranks(path: str) -> dict[bytes, int]:
    """Pieces and their ids from a rank file (one base64 piece and its rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _letters(piece: bytes) -> str:
    return piece.decode("latin-1").translate(_LETTER)


def _varint(n: int) -> bytes:
    low = bytearray()
    while n > 127:
        low.append(n & 127 | 128)
        n >>= 7
    return bytes([*low, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protobuf field: text and messages by length, floats in 32 bits, integers as varints."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model in which piece ids equal ranks.

    A piece's score is its negative rank, so the lowest rank merges first. The
    normaliser is the identity and adds, removes and escapes no white space.
    """
    ordered = sorted(ranks, key=ranks.get)
    if [ranks[p] for p in ordered] != list(range(len(ordered))):
        raise ValueError("ranks must run from 0 without gaps")
    pieces = [_field(1, _letters(p).encode()) + _field(2, float(-k)) + _field(3, _NORMAL) for k, p in enumerate(ordered)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN))
    trainer = _field(3, _BPE) + _field(4, len(pieces)) + _field(40, len(ordered))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBPE:
    """Encodes and decodes texts; ids travel as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.pieces = ranks, np.array(sorted(ranks, key=ranks.get), dtype=object)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(ranks))
        self.split = regex.compile(PATTERN).findall
        # A word stands for its chunk without the space before it. Only the first chunk has none, and is given one.
        self.memo = Memo(lambda words: self._encode_chunks([w[1:] if w.startswith(" ") else " " + w for w in words]))

    def _encode_chunks(self, new: list[str]) -> Iterator[bytes]:
        for at in range(0, len(new), _AT_ONCE):
            tokens = [self.split(chunk) for chunk in new[at : at + _AT_ONCE]]
            ids, ends = self._merge([t.encode() for chunk in tokens for t in chunk])
            ends = ends[np.cumsum([0, *map(len, tokens)])].tolist()
            yield from map(ids.__getitem__, map(slice, ends[:-1], ends[1:]))

    def _merge(self, tokens: list[bytes]) -> tuple[bytes, np.ndarray]:
        """Ids of all pre-tokens, and the bytes at which those of each end, after a 0.

        A pre-token that is a piece as a whole keeps its id; the model merges the others, all in one text.
        """
        ids = np.array([self.ranks.get(t, -1) for t in tokens], dtype=np.int64)
        open_ = b"".join([t + _BETWEEN for t in tokens if t not in self.ranks])
        merged = np.array(self.model.encode(open_.decode("latin-1").translate(_LETTER_OR_SPACE)), dtype=np.int64)
        between = merged == len(self.ranks)
        sizes = np.ones(len(ids), dtype=np.int64)
        sizes[ids < 0] = np.diff(np.flatnonzero(between), prepend=-1) - 1
        ids = np.repeat(ids, sizes)
        ids[ids < 0] = merged[~between]
        return ids.astype("<u4").tobytes(), 4 * np.r_[0, np.cumsum(sizes)]

    def encode(self, text: str) -> bytes:
        first, rest = chunks(text)
        return b"".join(self.memo.values_of([" " + first, *rest]))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self.pieces[np.frombuffer(ids, dtype="<u4")].tolist())


@cache
def _codec(ranks: tuple[tuple[bytes, int], ...]) -> ByteBPE:
    return ByteBPE(dict(ranks))


def round_trip(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again, and describe both.

    Returns one row per input row: ``id_col``, n_tokens, ids_sha256 (of the ids as
    little-endian unsigned 32-bit integers) and decoded_sha256 (of the decoded
    bytes). A null text counts as empty and has no tokens; other columns are
    ignored; an empty table gives an empty result. ``ranks`` is one tokenizer's
    vocabulary, whose size does not depend on the data.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(vocabulary.value)
        for texts in batches:
            rows = []
            for text in texts:
                ids = codec.encode(text)
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    described = docs.select(F.col(id_col), describe(F.coalesce(F.col(text_col), F.lit(""))).alias("codes"))
    return described.select(id_col, "codes.*")
