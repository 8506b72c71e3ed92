"""LLM training data preparation: filtering, deduplication, scoring, tokenization and sharding.

Operators take a DataFrame of documents with a `text` column. Those that choose between rows also
require `doc_id`. Nothing else in the library depends on this subpackage.
"""
