"""Passages that repeat themselves: runs of words with a short period, found in one pass over each text.

When the word ``lag`` places back is the same for many words on end, the text
repeats with that period. For each word in turn, the lags of its earlier
occurrences grow by one match; a lag that the next word does not continue has
ended and gives a run if it lasted long enough.

Most earlier occurrences of a word cannot belong to a run. A run has at least
MIN_PERIODS periods, so for some width of 16, 32, 64, ... words it holds that the
period is no longer than the width and no shorter than half of it, and that the
run matches itself for at least that many words. The latest earlier place of a
word *together with the words before it*, that many in all, is then exactly one
period back: a closer one would give the run a shorter period. So one earlier place
per word and width is enough, and the work grows with n log n, even for a text that
repeats one word a million times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Periods that a run holds at least.
MIN_PERIODS = 3
_FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def earlier_places(words: np.ndarray, narrowest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(width, places, lags) for each width from ``narrowest``, doubling.

    ``places`` are the words that end a sequence of ``width`` words seen before, in
    order, and ``lags`` how far back it was seen last. ``words`` are numbers from 0.
    Sequences of twice the width are named by the names of their halves, and only
    where both halves occur more than once.
    """
    n, width = len(words), 1
    names, places = words.astype(np.int64), np.arange(len(words))
    while 2 * width < n and len(places):
        places = places[places >= 2 * width - 1]
        places = places[names[places - width] >= 0]
        key = names[places] * n + names[places - width]
        order = np.argsort(key, kind="stable")
        key, ordered = key[order], places[order]
        same = key[1:] == key[:-1]
        width *= 2
        if width >= narrowest:
            again, before = ordered[1:][same], ordered[:-1][same]
            in_order = np.argsort(again)
            yield width, again[in_order], (again - before)[in_order]
        repeated = np.r_[False, same] | np.r_[same, False] if len(key) else same
        names = np.full(n, -1)
        names[ordered[repeated]] = np.cumsum(np.r_[False, ~same])[repeated]
        places = np.sort(ordered[repeated])


def find_runs(words: np.ndarray, least: int = 24) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    A run is a stretch of at least ``least`` words, and of MIN_PERIODS times its
    smallest period, that cannot be extended on either side.
    """
    narrowest = 1 << ((2 * least // 3).bit_length() - 1)
    found = []
    for width, places, lags in earlier_places(words, narrowest):
        own = (lags <= width) & ((lags > width // 2) | (width == narrowest))
        if own.any():
            found.append(np.stack([places[own], lags[own], np.full(own.sum(), width)]))
    if not found:
        return []
    matches = np.concatenate(found, axis=1)
    runs: list[tuple[int, int, int]] = []
    active: dict[int, list[int]] = {}  # lag -> first and last word matched so far

    def end(lag: int) -> None:
        first, last = active.pop(lag)
        if last - first + 1 + lag >= max(least, MIN_PERIODS * lag):
            runs.append((first - lag, last - first + 1 + lag, lag))

    now = -1
    for place, lag, width in matches[:, np.argsort(matches[0], kind="stable")].T.tolist():
        if place != now:
            for old in [x for x, (_, last) in active.items() if last < place - 1]:
                end(old)
            now = place
        if lag in active:
            active[lag][1] = place
        else:
            active[lag] = [place - width + 1, place]
    for lag in list(active):
        end(lag)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(text: str | None, least: int) -> tuple[list[dict], str]:
    words = (text or "").encode().split()  # of bytes, so only at ASCII white space
    if len(words) < least:
        return [], b" ".join(words).decode()
    numbers = dict(zip(words, range(len(words))))
    runs = find_runs(np.array([numbers[word] for word in words]), least)
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [word for word, stays in zip(words, kept.tolist()) if stays]
    return [dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(words).decode()


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 24) -> DataFrame:
    """Find the runs of every text and leave one period of each.

    Words are what ASCII white space separates. Returns one row per input row:
    ``id_col``, runs (start as a word number from 0, length and period in words, by
    start and period) and collapsed (the words left, joined by single spaces). A null
    text counts as empty and gives no runs and an empty string; repeated rows give
    repeated results; other columns are ignored; an empty table gives an empty result.
    """

    @F.pandas_udf(_FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_collapse(text, least) for text in texts], columns=["runs", "collapsed"])

    return docs.select(F.col(id_col), find(F.col(text_col)).alias("found")).select(id_col, "found.*")
