"""Operators that turn a raw text corpus into training data for language models.

Input documents need an integer `doc_id` column and a `text` column. Rows that share an id must be
exact duplicates. The rest of the library does not depend on this package.
"""
