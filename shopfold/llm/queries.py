"""The corpus operators applied to a folder of tables (``documents``, ``embeddings``, ``pages``).

``tokenizers`` is the folder with the vocabulary files; by default the one that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfold.llm import byte_bpe, cover_tree, exact_dedup, language, nearest, packing, simhash, source_audit, url_rules, warc, word_pieces
from shopfold.llm.common import prepare
from shopfold.session import work_dir

URL_RULES = [
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def vocabulary(tokenizers: str | None = None) -> dict[bytes, int]:
    return byte_bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings: links at a cosine of 0.95 or more, and their components."""
    return cover_tree.embedding_links(table(spark, folder, "embeddings"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, repeated payloads as revisits, and index the archives."""
    path = work_dir(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    key = F.col("doc_id").cast("string")
    held_out = F.coalesce(F.crc32(key) % 4 == 2, F.lit(False))
    model = language.train(docs.where(~held_out), key)
    predicted = docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), model).alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose SimHash fingerprints over four-word shingles are joined by links of at most four bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words_per_shingle=4, max_bits=4)


def token_codes(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as digests."""
    return byte_bpe.round_trip(table(spark, folder, "documents"), vocabulary(tokenizers))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose texts are equal up to white space, and which of them stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), vocabulary(tokenizers), size=2048, end_id=0)


def word_piece_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Words and greedy word pieces of every document, to size token budgets before tokenizing."""
    return word_pieces.count_pieces(table(spark, folder, "documents"), vocabulary(tokenizers))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl rules allow or block."""
    return url_rules.judge_urls(table(spark, folder, "pages"), URL_RULES, default="allow")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, for spot checks of what the index holds."""
    return nearest.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return source_audit.source_divergence(table(spark, folder, "documents"))
