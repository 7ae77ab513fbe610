"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents (``doc_id``,
``text``, ``lang``, ``source``) or conversations; ``queries`` applies them to
the tables of a data folder. Nothing else in the package depends on these
modules.
"""
