"""Text corpus preparation for language models: filtering, deduplication, scoring, tokenization and archiving.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Nothing else in the library imports this package.
"""
