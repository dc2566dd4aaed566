import hashlib
import os
import random
import zlib
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from shopfold.llm import language
from shopfold.llm.byte_bpe import PATTERN, ByteBPE, round_trip
from shopfold.llm.packing import Bins, Tokens, pack
from shopfold.llm.queries import document_languages
from shopfold.llm.word_pieces import PieceCounter, count_pieces

_CODECS = {}


def library(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def codecs(ranks):
    if not _CODECS:
        _CODECS.update(encode=library(ranks), sentencepiece=ByteBPE(ranks), merged=Tokens(ranks))
    return _CODECS.values()


def test_both_encoders_match_the_tokenizer_library(ranks):
    encode, pieces, merged = codecs(ranks)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("ab 's\n\t.7é漢 \x85\x1c 🙂Q"), max_size=40) | st.text(max_size=30))
    def check(text):
        ids = np.array(encode(text), dtype="<u4").tobytes()
        assert pieces.encode(text) == merged.encode(text) == ids
        assert pieces.decode(ids) == text.encode()

    check()


def test_new_words_are_merged_together(ranks, monkeypatch):
    text = " ".join(f"Xq{k}zv,'s\x1c{k}é" for k in range(300))  # made up, so that no word is a piece
    codec, given = ByteBPE(ranks), []
    merge = codec.model.encode
    monkeypatch.setattr(codec, "model", SimpleNamespace(encode=lambda letters: given.append(letters) or merge(letters)))
    for _ in range(2):  # the second time all words are known
        assert codec.encode(text) == np.array(library(ranks)(text), dtype="<u4").tobytes()
    assert len(given) == 2 and all(isinstance(letters, str) for letters in given)


def test_piece_that_no_merge_reaches_keeps_its_id():
    ranks = {bytes([k]): k for k in range(256)} | {b"abc": 256, b" abc": 257}
    texts = ["", " ", "abc", "abcd abc", "abc  abc abc\n", " abc abc", "é abc's"]
    codec = ByteBPE(ranks)
    for text in texts:
        ids = codec.encode(text)
        assert ids == np.array(library(ranks)(text), dtype="<u4").tobytes() and codec.decode(ids) == text.encode()


def test_round_trip_of_odd_texts(documents, ranks):
    encode = library(ranks)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    found = {r.doc_id: r for r in round_trip(documents, ranks).collect()}
    assert found.keys() == texts.keys()
    for k, text in texts.items():
        ids = np.array(encode(text), dtype="<u4")
        assert (found[k].n_tokens, found[k].ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert found[k].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert round_trip(documents.limit(0), ranks).collect() == []


def greedy(word, pieces):
    total, at = 0, 0
    while at < len(word):
        ends = [end for end in range(at + 1, len(word) + 1) if word[at:end] in pieces]
        if not ends:
            return 1
        total, at = total + 1, ends[-1]
    return total


def test_piece_counts_match_greedy_search():
    rng = random.Random(2)
    for _ in range(60):
        pieces = {bytes(rng.choices(b"abc", k=rng.randint(1, 5))) for _ in range(12)}
        pieces |= {b" " + p for p in rng.sample(sorted(pieces), min(6, len(pieces)))}
        counter = PieceCounter(pieces)
        for _ in range(80):
            word = bytes(rng.choices(b"abc", k=rng.randint(1, 12)))
            assert counter.count(word) == greedy(b" " + word, pieces), (word, pieces)


def test_piece_counts_of_odd_texts(documents, ranks):
    found = {r.doc_id: (r.n_words, r.n_pieces) for r in count_pieces(documents, ranks).collect()}
    for row in documents.collect():
        words = (row.text or "").encode().split()
        assert found[row.doc_id] == (len(words), sum(greedy(b" " + w, ranks) for w in words[:50]))


def test_packing_is_whole_and_tight(spark, documents, ranks):
    rng = random.Random(4)
    made = [(100 + k, " ".join(["word"] * rng.randint(1, 150))) for k in range(400)]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    encode, size = library(ranks), 100
    ids = {r.doc_id: [*encode(r.text or ""), 0] for r in docs.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs, ranks, size=size).collect():
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], dtype="<u4")
        assert zlib.crc32(part.tobytes()) == r.ids_crc32 and (r.piece == 0 or r.length == size)
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, own in ids.items():
        assert [x[0] for x in sorted(pieces[k])] == list(range(len(pieces[k]))) and sum(x[2] for x in pieces[k]) == len(own)
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= size
    assert len(sequences) <= -(-sum(map(len, ids.values())) // size) + 1
    assert pack(docs.limit(0), ranks).collect() == []


def used(bins):
    assert all(bins.lengths[bins.bin_of == k].sum() == bins.size - free for k, free in enumerate(bins.free)) and bins.free.min() >= 0
    return int((bins.free < bins.size).sum())


def test_search_empties_a_bin_that_best_fit_leaves():
    bins = Bins(np.array([44, 24, 24, 22, 21, 17, 8, 8, 6, 6]), 60)
    assert used(bins) == 4
    bins.search()
    assert used(bins) == 3


def test_search_comes_close_to_packings_without_a_gap():
    rng = np.random.default_rng(1)
    before = after = 0
    for _ in range(40):  # 20 full bins each, cut at random places
        cuts = [np.r_[0, np.sort(rng.choice(np.arange(1, 100), rng.integers(1, 5), replace=False)), 100] for _ in range(20)]
        bins = Bins(np.concatenate([np.diff(cut) for cut in cuts]), 100)
        before += used(bins)
        bins.search()
        after += used(bins)
    assert before >= 40 * 20 + 30 and after <= 40 * 20 + 15


def test_two_documents_of_a_bin_can_be_exchanged_for_one():
    bins = Bins(np.array([93] + [9] * 8 + [6, 4, 3]), 100)  # best fit: 93+6, the others
    assert bins.free.tolist() == [1, 21]
    bins.groups, bins.full = bins._groups_of(np.arange(12)), bins._groups_of(np.arange(0))
    assert bins._exchange(1)  # 4+3 for the 6
    assert bins.free.tolist() == [0, 22]


def test_packed_ids_are_those_of_the_tokenizers_library(documents, ranks):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    made_up = documents.select("doc_id", "text").union(documents.sparkSession.createDataFrame([(50, "a <|endoftext|> b </s>")], "doc_id long, text string"))
    found = {r.doc_id: r.ids_crc32 for r in pack(made_up, ranks, size=100_000).collect()}
    for r in made_up.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert found[r.doc_id] == zlib.crc32(ids.tobytes())


def test_language_is_learned_and_odd_texts_are_undetermined(spark, documents):
    rng = random.Random(6)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["ße", "ür", "sch"], "cc": ["ción", "ñe", "lo"]}  # made-up languages
    made = [(k, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(rng.randint(5, 200))), lang) for k in range(600) for lang in [rng.choice(list(sounds))]]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 400"), docs["doc_id"])
    held_out = docs.where("doc_id >= 400").select("lang", language.predict_language(docs["text"], model).alias("found")).collect()
    assert np.mean([r.lang == r.found.lang for r in held_out]) > 0.98
    odd = documents.select("text", language.predict_language(documents["text"], model).alias("found")).collect()
    for r in odd:
        assert (r.found.lang == "und") == (not any(c.isalpha() for c in r.text or ""))
        assert 0 <= r.found.score <= 1


@pytest.mark.parametrize("rows", [[], [(1, "some text", None), (2, None, "en"), (3, "12", None)], [(1, "", "en"), (2, "text", None), (6, "", "de")]])
def test_without_labelled_text_every_document_still_gets_its_row(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: (r.held_out, r.lang_pred, r.score) for r in document_languages(spark, str(tmp_path)).collect()}
    assert found == {k: (zlib.crc32(str(k).encode()) % 4 == 2, "und", 0.0) for k, _, _ in rows}


def test_held_out_documents_are_never_learned_from(spark, tmp_path):
    held_out = [k for k in range(2000) if zlib.crc32(str(k).encode()) % 4 == 2]
    others = [k for k in range(2000) if k not in set(held_out)]
    rows = [(k, "kato mika tomi " * 20, "aa") for k in others[:200]] + [(k, "ürße schür ßesch " * 20, "bb") for k in others[200:400]]
    rows += [(k, "kato mika tomi " * 20, "never learned") for k in held_out[:50]] + [(held_out[50], "...", "aa")]  # made-up languages
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in document_languages(spark, str(tmp_path)).collect()}
    assert {found[k].lang_pred for k in held_out[:50]} == {"aa"} and found[held_out[50]].lang_pred == "und"
    assert all(found[k].held_out == (k in set(held_out)) for k, _, _ in rows)
