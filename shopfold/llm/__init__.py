"""Preparing text corpora for language-model training: deduplication, language
identification, tokenisation, packing, chat formatting, archives and URL rules."""
