"""Packing documents into training sequences: best fit, then local search by swaps."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfold.llm.byte_bpe import PATTERN
from shopfold.llm.common import staged

#: Pieces that are packed together in one task.
SHARD = 50_000
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
#: White space as the split pattern sees it, and each place before the last of several in front of a word.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CUT = re.compile(f"[{_SPACE}](?=[{_SPACE}][^{_SPACE}])")


class Tokens:
    """Encodes texts to ids as little-endian unsigned 32-bit integers.

    The split pattern looks ahead to leave the last white space in front of a word to
    that word, and looking ahead is slow. Texts are cut at those places instead, so
    the pattern can do without.
    """

    def __init__(self, ranks: dict[bytes, int]):
        pattern = PATTERN.replace(r"\s+(?!\S)|", "")
        self.merge = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> bytes:
        ends = [m.end() for m in _CUT.finditer(text)]
        packed = bytearray()
        for start, end in zip([0, *ends], [*ends, len(text)]):
            ids = self.merge(text[start:end])
            packed += struct.pack(f"<{len(ids)}I", *ids)
        return bytes(packed)


@cache
def _tokens(ranks: tuple[tuple[bytes, int], ...]) -> Tokens:
    return Tokens(dict(ranks))


def cut(docs: DataFrame, ranks: dict[bytes, int], size: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and cut those longer than ``size``.

    All pieces of a cut document are full but the first, which takes the rest.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(ranks.items()))
    end = struct.pack("<I", end_id)

    @F.pandas_udf("array<struct<start: long, length: long, ids_crc32: long>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = _tokens(vocabulary.value)
        for texts in batches:
            yield pd.Series([_cut(tokens.encode(text) + end, size) for text in texts])

    rows = docs.select(F.col(id_col).alias("doc_id"), pieces(F.coalesce(F.col(text_col), F.lit(""))).alias("pieces"))
    return rows.select("doc_id", F.posexplode("pieces").alias("piece", "x")).select("doc_id", "piece", "x.*")


def _cut(ids: bytes, size: int) -> list[dict]:
    total = len(ids) // 4
    ends = range(total % size or size, total + 1, size) if total > size else [total]
    starts = [0, *ends]
    return [{"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a : 4 * b])} for a, b in zip(starts, ends)]


class Bins:
    """Bins of one size; keeps the bins of each amount of free space at hand."""

    def __init__(self, lengths: np.ndarray, size: int):
        self.lengths, self.size = lengths, size
        self.bin_of = np.full(len(lengths), -1)
        self.free: list[int] = []
        by_free: list[list[int]] = [[] for _ in range(size + 1)]
        seen = 0  # bit f is set while some bin has f tokens free
        for item in np.argsort(-lengths, kind="stable").tolist():
            length = int(lengths[item])
            if fitting := seen >> length:
                room = length + (fitting & -fitting).bit_length() - 1
                chosen = by_free[room].pop()
                if not by_free[room]:
                    seen ^= 1 << room
            else:
                room, chosen = size, len(self.free)
                self.free.append(size)
            self.bin_of[item] = chosen
            left = room - length
            self.free[chosen] = left
            by_free[left].append(chosen)
            seen |= 1 << left
        self.free = np.array(self.free, dtype=np.int64)

    def search(self) -> None:
        """Exchange documents between bins with free space while squared fill rises, until no bin can be emptied.

        Bins are taken from the emptiest on. Each gives documents to the others: it
        moves one, or exchanges one for one, two for one or one for two. Where no such
        step is left, it takes two documents for one of the same total, which leaves all
        fills alike but opens new steps. What a bin has given stays given, even if it
        cannot be emptied.
        """
        least = -(-int(self.lengths.sum()) // self.size)
        if (self.free < self.size).sum() <= least:
            return
        is_full = self.free[self.bin_of] == 0
        self.groups, self.full = (self._groups_of(np.flatnonzero(items)) for items in (~is_full, is_full))
        self.full = self.full[:, self.full[3] >= 0]  # of full bins only pairs are ever taken
        changed = True
        while changed:
            changed = False
            for source in np.argsort(-self.free, kind="stable").tolist():
                if (self.free < self.size).sum() <= least:
                    return
                while 0 < self.free[source] < self.size and self._exchange(source):
                    changed = True

    def _groups_of(self, items: np.ndarray) -> np.ndarray:
        """Columns (bin, total, document, other document) of what the bins of ``items`` can give at once.

        That is nothing, one document or two; -1 stands for none. Documents of one
        length in a bin are alike, so two of each stand for all.
        """
        items = items[np.lexsort([self.lengths[items], self.bin_of[items]])]
        bins, lengths = self.bin_of[items], self.lengths[items]
        third = np.zeros(len(items), dtype=bool)
        third[2:] = (bins[2:] == bins[:-2]) & (lengths[2:] == lengths[:-2])
        items, bins, lengths = items[~third], bins[~third], lengths[~third]
        none = np.full(len(items), -1)
        nothing = np.unique(bins)
        found = [np.stack([nothing, 0 * nothing, none[: len(nothing)], none[: len(nothing)]]), np.stack([bins, lengths, items, none])]
        for apart in range(1, len(items)):
            same = np.flatnonzero(bins[apart:] == bins[:-apart])
            if not len(same):
                break
            found.append(np.stack([bins[same], lengths[same] + lengths[same + apart], items[same], items[same + apart]]))
        return np.concatenate(found, axis=1)

    def _exchange(self, source: int) -> bool:
        """Make the exchange out of ``source`` that raises squared fill most, if there is any."""
        bins, _, one, two = self.groups
        own = bins == source
        given = self.groups[:, own & (one >= 0)]
        single = given[:, given[3] < 0]
        if self._best(source, given, ~own & (two < 0)) or self._best(source, single, ~own & (two >= 0)):
            return True
        # One document for two of the same total in a fuller bin: smaller ones find a place more easily.
        wanted = np.zeros(self.size + 1, dtype=bool)
        wanted[single[1]] = True
        for groups in (self.full, self.groups):
            same = np.flatnonzero(wanted[groups[1]])
            same = same[(groups[3, same] >= 0) & (self.free[groups[0, same]] < self.free[source])]
            if len(same):
                taken = groups[:, same[groups[1, same].argmax()]]
                self._swap(source, single[:, single[1] == taken[1]][:, 0], taken)
                return True
        return False

    def _best(self, source: int, given: np.ndarray, allowed: np.ndarray) -> bool:
        taken = self.groups[:, allowed]
        if not taken.size or not given.size:
            return False
        most = np.zeros(self.size + 1, dtype=np.int64)  # the largest total up to each number of tokens
        most[given[1]] = given[1]
        most = np.maximum.accumulate(most)
        room = self.free[taken[0]]
        moved = most[taken[1] + room] - taken[1]
        # (t + m)^2 + (s - m)^2 > t^2 + s^2 for fills t and s, if m tokens move from s to t
        rise = np.where(moved > 0, moved * (self.free[source] - room + moved), 0)
        best = int(rise.argmax())
        if rise[best] <= 0:
            return False
        self._swap(source, given[:, given[1] == moved[best] + taken[1, best]][:, 0], taken[:, best])
        return True

    def _swap(self, source: int, given: np.ndarray, taken: np.ndarray) -> None:
        """Put the documents of one group into the other's bin and the reverse."""
        target, moved = int(taken[0]), int(given[1] - taken[1])
        self.bin_of[given[2:][given[2:] >= 0]] = target
        self.bin_of[taken[2:][taken[2:] >= 0]] = source
        self.free[target] -= moved
        self.free[source] += moved
        for changed, was_full in ((source, False), (target, self.free[target] + moved == 0)):
            own = self._groups_of(np.flatnonzero(self.bin_of == changed))
            if was_full:
                self.full = self.full[:, self.full[0] != changed]
            else:
                self.groups = self.groups[:, self.groups[0] != changed]
            if self.free[changed]:
                self.groups = np.concatenate([self.groups, own], axis=1)
            else:
                self.full = np.concatenate([self.full, own[:, own[3] >= 0]], axis=1)


def _pack_shard(size: int, level: int, last: bool):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "piece", "start", "length", "ids_crc32"], ignore_index=True)
        bins = Bins(frame["length"].to_numpy(), size)
        if last:
            bins.search()
        frame["offset"] = frame.groupby(bins.bin_of)["length"].cumsum() - frame["length"]
        frame["sequence_id"] = (level * 2**56) + frame["shard"] * 2**24 + bins.bin_of
        frame["free"] = bins.free[bins.bin_of]
        return frame.drop(columns="shard")

    return run


def pack(
    docs: DataFrame, ranks: dict[bytes, int], size: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as the search finds.

    Returns one row per piece: doc_id, piece, start (tokens of its document before
    it), length, ids_crc32, sequence_id and offset (its place in the sequence). A
    null text counts as empty and is its ``end_id`` alone; repeated rows are packed
    repeatedly; other columns are ignored; an empty table gives an empty result.

    Pieces are dealt at random into shards of about SHARD, each packed by one task.
    The documents of sequences with free space are gathered and packed anew, until one
    shard holds them or they no longer get fewer. The local search then runs on these.
    """
    pieces = staged(cut(docs, ranks, size, end_id, id_col, text_col), "pieces")
    done, level, before = [], 0, None
    schema = f"{PACKED}, free long"
    while True:
        count = pieces.count()
        shards = -(-count // SHARD) or 1
        shard = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(level)), F.lit(shards))
        last = shards == 1 or before is not None and count > before // 2
        packed = pieces.withColumn("shard", shard).groupBy("shard").applyInPandas(_pack_shard(size, level, last), schema)
        packed = staged(packed, "packed")
        if last:
            done.append(packed)
            break
        done.append(packed.where("free = 0"))
        pieces = packed.where("free > 0").drop("sequence_id", "offset", "free")
        level, before = level + 1, count
    whole = done[0]
    for part in done[1:]:
        whole = whole.union(part)
    return whole.drop("free")
