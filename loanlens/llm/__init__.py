"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over a table of documents
or conversations; ``jobs`` applies them to a folder of Parquet tables.
"""
