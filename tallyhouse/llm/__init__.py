"""Corpus preprocessing for language model training: filtering, deduplication, scoring and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read no other columns
unless documented, so extra columns may have any name. Nothing else in the library depends on this package.
"""
