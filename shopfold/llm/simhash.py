"""SimHash near-duplicates, with candidates from the Golay code.

The binary Golay code puts every 23-bit word within three bits of one codeword.
Two words that differ in at most two bits both lie within four bits of the
codeword nearest to a word halfway between them, so the codewords within four
bits of a word, about five on average, serve as error-tolerant keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfold.llm.common import staged
from shopfold.llm.components import connected_components

#: Three segments of the 64 bits: (first bit, number of bits).
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Differing bits that the keys are sure to bridge: of four, two segments have two together at most.
MAX_BITS = 4
#: About so many fingerprints of one key make a block; a task compares two blocks at most.
BLOCK = 20_000
#: One fingerprint in so many is counted to tell how many blocks a key needs.
_COUNTED = 16
_GENERATOR = 0b101011100011
_SEED = 42


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """Unsigned 64-bit fingerprint: a bit is set if over half of the shingle hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    spans = zip(starts, ends[words_per_shingle - 1 :]) if len(words) >= words_per_shingle else [(0, ends[-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], _SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 65_536):
        part = np.unpackbits(hashes[k : k + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += part.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """(id, fp) with the fingerprint's bits as a signed long."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            fps = np.array([fingerprint(x, words_per_shingle) for x in frame["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": frame["id"], "fp": fps.view(np.int64)})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInPandas(run, "id long, fp long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the code's generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, _GENERATOR << (bit - 11), 0)
    return rest


@cache
def _errors() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the error patterns of at most four bits that have it, and their number."""
    patterns = np.array([sum(1 << i for i in c) for n in range(5) for c in combinations(range(23), n)])
    syndromes = _syndrome(patterns)
    order = np.argsort(syndromes, kind="stable")
    counts = np.bincount(syndromes, minlength=2048)
    table = np.zeros((2048, counts.max()), dtype=np.int64)
    within = np.arange(len(patterns)) - np.repeat(np.cumsum(counts) - counts, counts)
    table[syndromes[order], within] = patterns[order]
    return table, counts


def _codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """12-bit indices of the codewords within four bits of each word (padded), and their number."""
    table, counts = _errors()
    syndromes = _syndrome(words)
    return (words[:, None] ^ table[syndromes]) >> 11, counts[syndromes]


def golay_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, position in ``fps``): two fingerprints within MAX_BITS bits share a key."""
    near = [_codewords((fps >> np.uint64(at) & np.uint64(2**n - 1)).astype(np.int64)) for at, n in SEGMENTS]
    keys, rows = [], []
    for pair, (left, right) in enumerate(combinations(near, 2)):
        for i in range(left[0].shape[1]):
            for j in range(right[0].shape[1]):
                here = np.flatnonzero((left[1] > i) & (right[1] > j))
                keys.append(pair << 24 | left[0][here, i] << 12 | right[0][here, j])
                rows.append(here)
    return np.concatenate(keys), np.concatenate(rows)


def _emit_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        fps = frame["fp"].to_numpy()
        keys, rows = golay_keys(fps.view(np.uint64))
        yield pd.DataFrame({"key": keys.astype(np.int32), "fp": fps[rows]})


def _dealt_keys(fps: DataFrame) -> DataFrame:
    """(key, fp) such that two fingerprints within MAX_BITS bits share a key, and no key has many more than two blocks.

    A key with more fingerprints than BLOCK is replaced by one for each pair of its
    blocks. Counts are estimates and decide on the number of blocks only. Two
    new keys that are equal by chance cost a few comparisons and change no link.
    """
    keys = fps.mapInPandas(_emit_keys, "key int, fp long")
    counted = fps.where(F.pmod(F.xxhash64("fp"), F.lit(_COUNTED)) == 0).mapInPandas(_emit_keys, "key int, fp long")
    blocks = F.ceil(F.count("*") * _COUNTED / BLOCK).cast("int")
    large = staged(counted.groupBy("key").agg(blocks.alias("blocks")).where("blocks > 1"), "large-keys")
    if large.isEmpty():
        return keys
    dealt = keys.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("key", "fp"), "blocks").cast("int"))
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pair = F.hash("key", F.least("own", "other"), F.greatest("own", "other"))
    key = F.when(F.col("blocks") == 1, F.col("key")).otherwise(pair)
    return dealt.where("blocks = 1 or own <> other").select(key.alias("key"), "fp")


def _reach(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Split distinct fingerprints into groups joined by links, each with its first member.

    A search that compares each reached fingerprint with those not yet reached
    only, so a dense group costs little more than one pass over it.
    """
    left = fps
    while len(left):
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            close = np.bitwise_count(left ^ queue.pop()) <= max_bits
            if close.any():
                found, left = left[close], left[~close]
                queue.extend(found)
                yield found, root


def _link(max_bits: int):
    """Links within runs of equal keys; a run's links are replaced by stars that join the same members."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, fp = np.empty(0, np.int32), np.empty(0, np.uint64)
        for frame in frames:
            key = np.concatenate([key, frame["key"].to_numpy()])
            fp = np.concatenate([fp, frame["fp"].to_numpy().view(np.uint64)])
            if len(key) < 200_000:
                continue
            whole = np.searchsorted(key, key[-1])
            yield links(key[:whole], fp[:whole])
            key, fp = key[whole:], fp[whole:]
        yield links(key, fp)

    def links(key: np.ndarray, fp: np.ndarray) -> pd.DataFrame:
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
        size = np.diff(np.r_[first, len(key)])
        a, b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for at, n in zip(first[size > 16], size[size > 16]):
            for found, root in _reach(fp[at : at + n], max_bits):
                a.append(found)
                b.append(np.full(len(found), root))
        small = np.repeat(size <= 16, size)
        key, fp = key[small], fp[small]
        here = np.arange(len(key))
        for step in range(1, 16):
            here = here[here + step < len(key)]
            here = here[key[here] == key[here + step]]
            close = here[np.bitwise_count(fp[here] ^ fp[here + step]) <= max_bits]
            a.append(fp[close + step])
            b.append(fp[close])
        pairs = pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})
        return pairs.drop_duplicates()

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 4, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group documents whose SimHash fingerprints are joined by links of ``max_bits`` or fewer differing bits.

    Returns one row per input row: ``id_col``, fingerprint (16 hex digits) and
    component_id, the smallest id that links reach. Words are runs of bytes
    without ASCII white space, in lower case for A-Z; a text with fewer words than
    a shingle is one shingle; null and blank texts have the fingerprint zero and
    are linked like any other. Other columns are ignored, repeated rows come back
    repeated, and an empty table gives an empty result.

    Copies with one fingerprint are combined first, so the keys and links concern
    distinct fingerprints only.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys bridge 0 to {MAX_BITS} differing bits, not {max_bits}")
    rows = staged(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    firsts = rows.groupBy("fp").agg(F.min("id").alias("first_id"))
    links = _dealt_keys(firsts.select("fp")).repartition("key").sortWithinPartitions("key", "fp").mapInPandas(_link(max_bits), "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "fp")
    named = firsts.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = staged(named.join(lowest, "component").select("fp", "component_id"), "fingerprint-groups")
    return rows.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
