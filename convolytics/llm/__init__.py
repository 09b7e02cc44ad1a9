"""Preparation of text corpora for language-model training: filtering, deduplication, redaction, formatting and mixing."""
