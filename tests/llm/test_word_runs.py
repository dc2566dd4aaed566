import random

import numpy as np
import pytest

from shopfold.llm.word_runs import collapse_runs, find_runs


def smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if all(words[k] == words[k - q] for k in range(q, len(words))))


def every_run(words, least):
    """All runs by comparing the words at every distance."""
    found, n = [], len(words)
    for q in range(1, n // 3 + 1):
        k = q
        while k < n:
            first = k
            while k < n and words[k] == words[k - q]:
                k += 1
            length = k - first + q
            if length >= max(least, 3 * q) and k > first and smallest_period(words[first - q : k]) == q:
                found.append((first - q, length, q))
            k += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least", [6, 9, 24, 30])
def test_runs_match_a_comparison_at_every_distance(least):
    rng = random.Random(least)
    seen = 0
    for _ in range(100):
        words = []
        while len(words) < rng.randint(0, 250):
            part = rng.choices(range(rng.randint(1, 4)), k=rng.randint(1, 30))
            words += (part * rng.randint(1, 6))[: rng.randint(1, 120)]
        expected = every_run(words, least)
        seen += len(expected)
        assert find_runs(np.array(words, dtype=np.int64), least) == expected
    assert seen > 25


def test_one_word_repeated_very_often():
    assert find_runs(np.zeros(1_000_000, dtype=np.int64)) == [(0, 1_000_000, 1)]


def test_texts_keep_one_period_of_each_run(spark, documents):
    rows = [(100, "start " + "a b c " * 9 + "end"), (100, "start " + "a b c " * 9 + "end"), (101, "a b " * 23), (102, "a b " * 24), (None, "x")]
    found = collapse_runs(documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    texts = {r.doc_id: r for r in found}
    assert len(found) == documents.count() + len(rows)
    assert texts[100].collapsed == "start a b c end" and [tuple(r) for r in texts[100].runs] == [(1, 27, 3)]
    assert texts[101].runs == [] and texts[102].collapsed == "a b"
    assert texts[0].collapsed == texts[1].collapsed == texts[2].collapsed == ""
    assert texts[4].collapsed == "one two three four five" and texts[None].collapsed == "x"
    clashing = documents.withColumnRenamed("kept", "runs")
    assert collapse_runs(clashing.limit(0)).collect() == []
    assert collapse_runs(clashing).count() == documents.count()
