"""Operators that prepare a text corpus for training language models.

Each module implements one operator as DataFrame functions and ends with a query that applies it to a directory of
tables. Documents have `doc_id` and `text` columns. Nothing else in the library imports this package.
"""
