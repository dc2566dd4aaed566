"""Language identification by a convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that the network sees at once, and the widths of its filters.
WINDOW = 128
WIDTHS = (2, 4)
FILTERS = 16


@dataclass
class LanguageModel:
    """Filters as one table per width and place: the response to each byte value."""

    languages: list[str]
    filters: dict[int, np.ndarray]  # width -> (width, 256, FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.bias, 0) @ self.weights + self.offsets


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def windows(text: bytes) -> np.ndarray:
    """The whole text in rows of WINDOW bytes, the last one filled up with zeros."""
    padded = text + bytes(-len(text) % WINDOW)
    return np.frombuffer(padded, dtype=np.uint8).reshape(-1, WINDOW)


def fit(texts: list[str], labels: list[str], epochs: int = 12, batch: int = 64, seed: int = 7) -> LanguageModel:
    """Train on labelled passages with Adam; rare languages weigh as much as common ones."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    rows, wanted = [np.zeros((0, WINDOW), dtype=np.uint8)], []
    for text, label in zip(texts, labels):
        own = windows(text.encode())
        rows.append(own)
        wanted += [languages.index(label)] * len(own)
    x, y = np.concatenate(rows), np.array(wanted, dtype=np.int64)
    weight = len(y) / max(len(languages), 1) / np.bincount(y, minlength=len(languages))
    n = FILTERS * len(WIDTHS)
    params = [rng.normal(0, 0.3, (w, 256, FILTERS)) for w in WIDTHS]
    params += [np.zeros(n), rng.normal(0, 0.3, (n, len(languages))), np.zeros(len(languages))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    model = LanguageModel(languages, dict(zip(WIDTHS, params)), *params[len(WIDTHS) :])
    places = np.arange(FILTERS)
    for step, picked in enumerate(_batches(rng, len(y), batch, epochs), 1):
        seen, aim = x[picked], y[picked]
        pooled, peaks = [], []
        for w, table in model.filters.items():
            response = sum(table[k][seen[:, k : WINDOW - w + 1 + k]] for k in range(w))
            peaks.append(response.argmax(axis=1))
            pooled.append(response.max(axis=1))
        pooled = np.concatenate(pooled, axis=1)
        hidden = np.maximum(pooled + model.bias, 0)
        slope = _softmax(hidden @ model.weights + model.offsets)
        slope[np.arange(len(aim)), aim] -= 1
        slope *= weight[aim, None] / len(aim)
        back = slope @ model.weights.T * (hidden > 0)
        slopes = []
        for i, (w, table) in enumerate(model.filters.items()):
            own, change = back[:, i * FILTERS : (i + 1) * FILTERS], np.zeros_like(table)
            for k in range(w):
                np.add.at(change[k], (np.take_along_axis(seen, peaks[i] + k, axis=1), places), own)
            slopes.append(change)
        slopes += [back.sum(axis=0), hidden.T @ slope, slope.sum(axis=0)]
        for p, g, (first, second) in zip(params, slopes, moments):
            first += 0.1 * (g - first)
            second += 0.001 * (g * g - second)
            p -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model


def _batches(rng: np.random.Generator, rows: int, batch: int, epochs: int) -> Iterator[np.ndarray]:
    for _ in range(epochs):
        order = rng.permutation(rows)
        for k in range(0, rows, batch):
            yield order[k : k + batch]


def train(
    labelled: DataFrame, key: Column, text_col: str = "text", lang_col: str = "lang", per_language: int = 800, passage: int = 512
) -> LanguageModel:
    """Fit the network on a bounded sample of ``labelled``.

    About ``per_language`` rows of each language are drawn by the hash of ``key``,
    and at most twice as many in all; each gives one passage of ``passage`` characters from a place in its text that
    the hash picks too. Rows without language, or whose text is null or empty, are not
    used. If none is left, the model knows no language.
    """
    rows = labelled.where((F.length(text_col) > 0) & F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not counts:
        return fit([], [])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    draw = F.pmod(F.xxhash64(key), F.lit(1_000_003))
    text = F.col(text_col)
    place = F.pmod(F.xxhash64(key, F.lit("place")), F.greatest(F.length(text) - passage, F.lit(0)) + 1)
    drawn = rows.where(draw < share[F.col(lang_col)] * 1_000_003)
    sample = drawn.select(F.substring(text, place.cast("int") + 1, F.lit(passage)).alias("text"), F.col(lang_col).alias("lang"))
    found = sorted(sample.limit(2 * per_language * len(counts)).collect())
    return fit([r.text for r in found], [r.lang for r in found])


class Classifier:
    """Applies a trained network to whole texts, cut into windows.

    The filters' tables are merged for pairs of bytes, so that a filter of width
    four takes two lookups at each place.
    """

    def __init__(self, model: LanguageModel):
        self.model = model
        pairs = np.arange(65_536)
        self.tables = {
            w: [(t[k][pairs >> 8] + t[k + 1][pairs & 255]).astype(np.float32) for k in range(0, w, 2)]
            for w, t in model.filters.items()
        }

    def _pool(self, rows: np.ndarray) -> np.ndarray:
        seen = rows.T.astype(np.int32)
        pairs = seen[:-1] << 8 | seen[1:]
        pooled = []
        for w, tables in self.tables.items():
            places = WINDOW - w + 1
            response = tables[0][pairs[:places]]
            for k, table in enumerate(tables[1:], 1):
                response += table[pairs[2 * k : 2 * k + places]]
            pooled.append(response.max(axis=0))
        return np.concatenate(pooled, axis=1)

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each non-empty text, and its mean probability."""
        total = np.zeros((len(texts), len(self.model.languages)))
        for k, text in enumerate(texts):
            rows = windows(text)
            for at in range(0, len(rows), 128):
                part = rows[at : at + 128]
                size = np.minimum(len(text) - WINDOW * np.arange(at, at + len(part)), WINDOW)
                total[k] += size @ _softmax(self.model.logits(self._pool(part)))
        total /= np.maximum(total.sum(axis=1, keepdims=True), 1)
        return total.argmax(axis=1), total.max(axis=1)


def predict_language(text: Column, model: LanguageModel, none: str = "und") -> Column:
    """Struct of lang (one of the learned languages) and score (0 to 1) for a text column.

    A text that is null or has no letter gets ``none`` with score 0, as do all texts if
    the model knows no language. The whole text
    counts: its windows' probabilities are averaged by their length.
    """
    if not model.languages:
        return F.struct(F.lit(none).alias("lang"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(model)
        for texts in batches:
            known = texts.notna().to_numpy()
            best, score = classifier.predict([x.encode("utf-8", "surrogatepass") for x in texts[known]])
            lang = np.full(len(texts), none, dtype=object)
            lang[known] = np.array(model.languages, dtype=object)[best]
            scores = np.zeros(len(texts))
            scores[known] = np.clip(score, 0, 1)
            yield pd.DataFrame({"lang": lang, "score": scores})

    return predict(F.when(text.rlike(r"\p{L}"), text))
