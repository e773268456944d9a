"""Operators that turn a text corpus into training data: filtering, deduplication, scoring, tokenization and sharding.

The input is a DataFrame of *documents* with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
depends on this package.
"""
