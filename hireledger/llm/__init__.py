"""Operators that prepare text corpora for training language models.

Documents are rows with an integer `doc_id` and a `text` column. Both may contain nulls or
duplicates. The rest of the library does not depend on this package.
"""
