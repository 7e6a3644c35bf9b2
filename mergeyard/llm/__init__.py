"""Preparing text corpora for language-model training: tokenizing, near-duplicate removal, mixing,
language and quality filters, chat formatting, vector search, HTML text and web archives."""
