"""Prepare text corpora for language-model training: filtering, deduplication, tokenization and archive formats.

Operators read only the ``doc_id`` and ``text`` columns of a document table, so extra columns
never cause name collisions. Null text is treated as an empty string.
"""
