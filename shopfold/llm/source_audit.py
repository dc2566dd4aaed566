"""How the sources of a language differ in their words, counted exactly.

The first pass finds the terms that occur in enough documents of a language. A
minimal perfect hash numbers them, in shards that tasks build. The second pass
counts the text again, now only into dense slots per language and source. All
figures that follow are integers, so results do not depend on the order of adding.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfold.llm.common import staged
from shopfold.llm.perfect_hash import PerfectHash, hashes

#: Terms in a shard of the perfect hash; each is built in one task.
SHARD = 32_768
#: Terms sent to the executors at once. A stored key has at most 64 bytes, which bounds the broadcast.
ROUND = 4_000_000
#: Sources of a language compared in one task.
TILE = 32
#: Entries that a task keeps in memory before it hands them on.
_PENDING, _SLOTS = 300_000, 16_000_000
#: The seed of Spark's xxhash64.
_SEED = 42
#: Shares are counted in parts of this number, cubed.
_STEP = 1000
_TERM = re.compile(rb"[a-z\x80-\xff]+")


def terms(text: str) -> list[bytes]:
    """Sequences of ASCII letters, lower-cased, and of characters beyond ASCII."""
    return _TERM.findall(text.encode().lower())  # bytes.lower changes A-Z only


def _key(term: bytes) -> bytes:
    """The term itself or, if it is longer than 64 bytes, its digest behind a zero byte that no term has."""
    return term if len(term) <= 64 else b"\0" + hashlib.sha256(term).digest()


def _count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(lang, term, docs): in how many documents each term occurs, in parts."""
    found: dict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            found[lang].update(set(terms(text)))
        if sum(map(len, found.values())) > _PENDING:
            yield from _listed(found)
            found.clear()
    yield from _listed(found)


def _listed(found: dict[str, Counter]) -> Iterator[pd.DataFrame]:
    for lang, counts in found.items():
        if counts:
            yield pd.DataFrame({"lang": lang, "term": [term.decode() for term in counts], "docs": list(counts.values())})


def _build_shard(frame: pd.DataFrame) -> pd.DataFrame:
    by_key = {_key(term.encode()): term for term in frame["term"]}
    built = PerfectHash(sorted(by_key))
    row = [frame["lang"].iloc[0], frame["shards"].iloc[0], frame["shard"].iloc[0], len(built), [by_key[k] for k in built.keys()], pickle.dumps(built)]
    return pd.DataFrame([row], columns=["lang", "shards", "shard", "size", "terms", "hash"])


def _recount(vocabulary: Broadcast):
    """(lang, source, shard, slot, n): occurrences of the terms of a broadcast vocabulary, in parts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shards: dict[tuple[str, int], PerfectHash] = {key: pickle.loads(packed) for key, packed in vocabulary.value[0].items()}
        number: dict[str, int] = vocabulary.value[1]
        pending: dict[tuple[str, str], Counter] = defaultdict(Counter)
        slots: dict[tuple[str, str, int], np.ndarray] = {}

        def fill() -> None:
            for (lang, source), counts in pending.items():
                keys, n = [_key(term) for term in counts], np.fromiter(counts.values(), dtype=np.int64)
                shard = hashes(list(counts), _SEED).astype(np.int64) % number[lang]
                for k in np.unique(shard).tolist():
                    if built := shards.get((lang, k)):
                        own = np.flatnonzero(shard == k)
                        found = built.find([keys[i] for i in own])
                        dense = slots.setdefault((lang, source, k), np.zeros(len(built), dtype=np.int64))
                        dense[found[found >= 0]] += n[own[found >= 0]]
            pending.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                if lang in number:
                    pending[lang, source].update(terms(text))
            if sum(map(len, pending.values())) > _PENDING:
                fill()
            if sum(map(len, slots.values())) > _SLOTS:
                yield from _occupied(slots)
                slots.clear()
        fill()
        yield from _occupied(slots)

    return run


def _occupied(slots: dict[tuple[str, str, int], np.ndarray]) -> Iterator[pd.DataFrame]:
    for (lang, source, shard), dense in slots.items():
        slot = np.flatnonzero(dense)
        if len(slot):
            yield pd.DataFrame({"lang": lang, "source": source, "shard": shard, "slot": slot, "n": dense[slot]})


def _rounds(shards: DataFrame) -> Iterator[tuple[dict, dict]]:
    """The shards in portions of at most ROUND terms: packed hashes by language and shard, and shards per language."""
    portion, taken = [], 0
    sizes = shards.select("lang", "shard", "shards", "size").orderBy("lang", "shard").collect()  # one row per SHARD terms
    for k, row in enumerate(sizes):
        portion.append(row)
        taken += row["size"]
        if k + 1 == len(sizes) or taken + sizes[k + 1]["size"] > ROUND:
            first, last = (F.struct(F.lit(r.lang).alias("lang"), F.lit(r.shard).alias("shard")) for r in (portion[0], portion[-1]))
            rows = shards.where(F.struct("lang", "shard").between(first, last)).select("lang", "shard", "hash").collect()
            yield {(r.lang, r.shard): bytes(r.hash) for r in rows}, {r.lang: r.shards for r in portion}
            portion, taken = [], 0


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(n: Column, total: Column) -> Column:
    """1 + floor(10^9 * (n + 2) / total), in three steps that stay within 64 bits."""
    share, rest = F.lit(1).cast("long"), n + 2
    for power in (_STEP**2, _STEP, 1):
        share, rest = share + _div(rest * _STEP, total) * power, rest * _STEP % total
    return share


def _compare(groups: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every two sources of a pair of tiles, over the terms of one shard."""
    groups = groups.sort_values(["tile", "source"], ignore_index=True)
    shares = np.repeat(groups["unseen"].to_numpy()[:, None], groups["size"].iloc[0], axis=1)
    shares[pd.Index(groups["source"]).get_indexer(counts["source"]), counts["slot"]] = counts["share"]
    low, high = groups["low"].iloc[0], groups["high"].iloc[0]
    left = np.flatnonzero(groups["tile"] == low)
    found = []
    for k in left:
        others = np.arange(k + 1, len(groups)) if low == high else np.arange(len(left), len(groups))
        if not len(others):
            continue
        p, q = shares[k], shares[others]
        value = ((p - q) ** 2 // (p + q)).sum(axis=1)
        found.append(pd.DataFrame({"lang": groups["lang"].iloc[0], "source": groups["source"][k], "item": groups["source"][others], "value": value}))
    return pd.concat(found) if found else pd.DataFrame(columns=["lang", "source", "item", "value"])


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(
    docs: DataFrame, least_docs: int = 10, top: int = 10, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Compare the word use of the sources within each language.

    A language keeps the terms that occur in at least ``least_docs`` of its documents.
    The share of a term is 1 + floor(10^9 * (n + 2) / (N + 2V)) for n occurrences, N of
    all V kept terms; the divergence of two shares p and q is floor((p-q)^2 / (p+q)).
    Returns (lang, source, part, item, value, rank). Part ``pair`` has the other sources
    of the language with the divergence summed over all kept terms, 0 if there are none;
    part ``term`` has the ``top`` terms that the source uses more than its language does.
    Ranks start at 1, largest value first, ties by item.

    Null texts, languages and sources count as empty strings; repeated rows count
    repeatedly; other columns are ignored; an empty table gives an empty result. A
    vocabulary of more than ROUND terms is counted in several passes over the text.
    """
    columns = {"lang": lang_col, "source": source_col, "text": text_col}
    rows = docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(key) for key, name in columns.items()])
    counted = rows.select("lang", "text").mapInPandas(_count_documents, "lang string, term string, docs long")
    kept = staged(counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs"), "terms")
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    dealt = kept.join(sizes.select("lang", F.ceil(F.col("terms") / SHARD).alias("shards")), "lang")
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("term"), "shards"))
    schema = "lang string, shards long, shard long, size long, terms array<string>, hash binary"
    shards = staged(dealt.groupBy("lang", "shard").applyInPandas(_build_shard, schema), "term-hashes")

    counts = _sum_rounds(rows, shards)
    groups = _with_totals(rows.select("lang", "source").distinct(), counts, sizes, ["lang", "source"])
    groups = staged(groups, "sources")
    slot = ["lang", "shard", "slot"]
    shares = counts.join(groups, ["lang", "source"]).select("source", *slot, _share(F.col("n"), F.col("total")).alias("share"))
    pairs = _ranked(_pairs(groups, shares, shards), "pair")

    whole = counts.groupBy(slot).agg(F.sum("n").alias("n"))
    whole = whole.join(_with_totals(sizes.select("lang"), counts, sizes, ["lang"]), "lang")
    names = shards.select("lang", "shard", F.posexplode("terms").alias("slot", "item"))
    usual = whole.join(names, slot).select(*slot, "item", _share(F.col("n"), F.col("total")).alias("usual"))
    p, q = F.col("share"), F.col("usual")
    leading = shares.join(usual, slot).where(p > q).select("lang", "source", "item", _div((p - q) * (p - q), p + q).alias("value"))
    return pairs.union(_ranked(leading, "term").where(F.col("rank") <= top))


def _sum_rounds(rows: DataFrame, shards: DataFrame) -> DataFrame:
    """(lang, source, shard, slot, n) over the whole vocabulary."""
    schema = "lang string, source string, shard long, slot int, n long"
    spark = rows.sparkSession
    counts = spark.createDataFrame([], schema)
    for portion in _rounds(shards):
        found = rows.mapInPandas(_recount(spark.sparkContext.broadcast(portion)), schema)
        summed = found.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))
        counts = counts.union(staged(summed, "term-counts"))
    return counts


def _with_totals(groups: DataFrame, counts: DataFrame, sizes: DataFrame, key: list[str]) -> DataFrame:
    """Each group with total, the sum of its counts raised by two for every kept term."""
    sums = counts.groupBy(key).agg(F.sum("n").alias("sum"))
    total = F.coalesce("sum", F.lit(0)) + 2 * F.coalesce("terms", F.lit(0))
    return groups.join(sums, key, "left").join(sizes, "lang", "left").select(*key, total.alias("total"))


def _pairs(groups: DataFrame, shares: DataFrame, shards: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, both ways round.

    Sources are dealt into tiles, and two tiles at a time are compared over the terms of a shard.
    """
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    tiles = -(-most // TILE)
    tile = F.pmod(F.xxhash64("source"), F.lit(tiles)).cast("int")

    def in_tiles(df: DataFrame) -> DataFrame:
        paired = df.select("*", tile.alias("tile"), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("other"))
        return paired.select("*", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))

    unseen = _share(F.lit(0).cast("long"), F.col("total")).alias("unseen")
    left = in_tiles(groups.join(shards.select("lang", "shard", "size"), "lang").select("lang", "shard", "size", "source", unseen))
    key = ["lang", "shard", "low", "high"]
    found = left.groupBy(key).cogroup(in_tiles(shares).groupBy(key)).applyInPandas(_compare, "lang string, source string, item string, value long")
    sums = found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = sums.union(sums.select("lang", "item", "source", "value"))
    every = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    return every.join(both, ["lang", "source", "item"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))
