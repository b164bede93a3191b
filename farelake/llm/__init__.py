"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``); ``jobs`` applies them to the
stored tables of a data folder. Nothing else in the library depends on this
subpackage.
"""
