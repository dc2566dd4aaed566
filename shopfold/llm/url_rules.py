"""Allow and block rules over URLs, matched by a bit-parallel wildcard automaton."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands between host and path in the matched text; neither can contain it.
BORDER = "#"
ANY = [x for x in range(256) if x != ord(BORDER)]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and the paths that start with ``path``.

    ``*`` stands for any run of characters and ``?`` for one byte, in both parts.
    """

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


class WildcardAutomaton:
    """Simulates all rules at once, one bit for each rule character, in 64-bit words.

    A set bit says that its rule has matched up to this character. Reading a
    byte shifts the bits by one and keeps those whose character agrees; a bit
    before a wildcard also stays where it is.
    """

    def __init__(self, rules: list[Rule]):
        accept, starts, loops, last = [], [], [], []
        for rule in rules:
            starts.append(len(accept))
            loops.append((len(accept), BORDER))  # a virtual first character, before any subdomain
            accept.append(None)
            for part, barrier in ((f".{rule.host.lower()}", BORDER), (f"{BORDER}{rule.path}*", "")):
                for char in part.encode():
                    if char == ord("*"):
                        loops.append((len(accept) - 1, barrier))
                    else:
                        accept.append(char)
            last.append(len(accept) - 1)
        words = -(-max(1, len(accept)) // 64)
        self.agree, self.stay = np.zeros((2, 256, words), dtype=np.uint64)
        self.start = np.zeros(words, dtype=np.uint64)
        for bit, char in enumerate(accept):
            if char is not None:
                self.agree[ANY if char == ord("?") else char, bit // 64] |= np.uint64(1 << bit % 64)
        for bit, barrier in loops:
            self.stay[:, bit // 64] |= np.uint64(1 << bit % 64)
            if barrier:
                self.stay[ord(barrier), bit // 64] &= ~np.uint64(1 << bit % 64)
        for bit in starts:
            self.start[bit // 64] |= np.uint64(1 << bit % 64)
        self.last = last

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """Boolean table: which text (row) each rule (column) matches."""
        sizes = np.array([len(x) for x in texts], dtype=np.int64)
        order = np.argsort(-sizes, kind="stable")
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        begins = (np.cumsum(sizes) - sizes)[order]
        running = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        state = np.tile(self.start, (len(texts), 1))
        for at, n in enumerate(running):
            char, now = data[begins[:n] + at], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.agree[char] | now & self.stay[char]
        found = np.empty((len(texts), len(self.last)), dtype=bool)
        for k, bit in enumerate(self.last):
            found[order, k] = state[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: list[Rule], default: str, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Give every URL the verdict of the longest rule that fits it, else ``default``.

    Returns one row per input row: ``id_col``, host, path, rule (its name, or
    null) and verdict. Of equally long rules the first one wins. Null URLs and
    those without ``://`` have an empty host and path and so fit no rule with a
    host. Other columns are ignored; an empty table gives an empty result. The
    rules are the caller's short list and travel with the function.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.name))
    names, verdicts = ([*(getattr(r, k) for r in ranked), other] for k, other in (("name", None), ("verdict", default)))

    @F.pandas_udf("rule string, verdict string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = WildcardAutomaton(ranked).matches([x.encode() for x in texts])
        best = np.where(found.any(axis=1), found.argmax(axis=1), len(ranked)) if ranked else np.zeros(len(texts), dtype=int)
        return pd.DataFrame({"rule": [names[k] for k in best], "verdict": [verdicts[k] for k in best]})

    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    judged = rows.withColumn("judged", judge(F.concat(F.lit("."), "host", F.lit(BORDER), "path")))
    return judged.select(id_col, "host", "path", "judged.rule", "judged.verdict")
