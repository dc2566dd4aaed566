import random
import re
from collections import Counter, defaultdict

import pytest

from shopfold.llm import source_audit
from shopfold.llm.perfect_hash import PerfectHash
from shopfold.llm.source_audit import source_divergence


def plain(rows, least, top):
    """The report by dictionaries, from (text, lang, source)."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in found]
        docs[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    result = set()
    for lang, source in counts:
        kept = [term for term, n in docs[lang].items() if n >= least]
        total = Counter()
        for (other, _), own in counts.items():
            if other == lang:
                total.update(own)

        def shares(own):
            n = sum(own[term] for term in kept)
            return {term: 1 + 10**9 * (own[term] + 2) // (n + 2 * len(kept)) for term in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        own, usual = shares(counts[lang, source]), shares(total)
        pairs = [(-sum(f(own[t], other[t]) for t in kept), s.encode()) for l, s in counts if l == lang and s != source for other in [shares(counts[l, s])]]
        terms = [(-f(own[t], usual[t]), t.encode()) for t in kept if counts[lang, source][t] and own[t] > usual[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            result |= {(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(items, 1)}
    return result


@pytest.mark.parametrize("small", [False, True])
def test_audit_equals_plain_counting(spark, documents, monkeypatch, small):
    if small:  # several shards, passes and tiles
        monkeypatch.setattr(source_audit, "SHARD", 7)
        monkeypatch.setattr(source_audit, "ROUND", 20)
        monkeypatch.setattr(source_audit, "TILE", 2)
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "abcDEé漢" for b in ("x", "Yz", "ß", "İ", "")] + ["long" * 40]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(["en", "de", None]), rng.choice(["web", "news", "", None, "shop", "é"])) for _ in range(300)]
    rows += [(None, "fr", "web"), ("1 2", "fr", "news"), (None, None, None), ("rare words", "it", "alone")]
    table = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, source string, term int")
    found = source_divergence(table, least_docs=10, top=4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows, 10, 4)
    assert source_divergence(table.limit(0)).collect() == []


def test_perfect_hash_numbers_all_keys_and_no_others():
    for n in (0, 1, 2, 63, 5000):
        keys = [b"key%d" % k for k in range(n)]
        built = PerfectHash(keys)
        assert sorted(built.find(keys)) == list(range(n)) and sorted(built.keys()) == sorted(keys)
        assert set(built.find([b"other%d" % k for k in range(1000)])) == {-1}
