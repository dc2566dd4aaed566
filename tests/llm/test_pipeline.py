import random

import corpus_pipeline


def test_pipeline_keeps_one_of_each_group(spark, tmp_path):
    words = [f"wort{k}" for k in range(200)]
    clean = " ".join(words)
    texts = [clean, clean, clean.replace("wort7 ", "wort7  "), None, "123", "another short text", clean[:400]]
    rows = [(k, text, "de", "src", len(text or "")) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted({r.doc_id for r in packed}) == [0, 5, 6]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns
        assert stage(spark, docs.limit(0), "").collect() == []


def test_missing_languages_are_named_and_stated_ones_kept(spark):
    rng = random.Random(8)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["ße", "ür", "sch"]}  # made-up languages
    wanted = [rng.choice(list(sounds)) for _ in range(300)]
    texts = [" ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(60)) for lang in wanted]
    rows = [(k, text, None if k % 10 == 0 else lang) for k, (text, lang) in enumerate(zip(texts, wanted))]
    stated = "bb" if wanted[0] == "aa" else "aa"  # not what the text looks like
    rows += [(300, texts[0], stated), (301, "12 . 7", None), (302, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_language(spark, docs, "").collect()}
    assert found == {**dict(enumerate(wanted)), 300: stated}


def test_pipeline_of_texts_without_any_usable_label(spark, tmp_path):
    rows = [(1, "", "en", "s", 0), (2, "some text", None, "s", 9), (3, "", "de", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    assert [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()] == [2]
