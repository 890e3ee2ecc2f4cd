"""Operators that prepare text corpora for training language models.

Every module holds one operator over a table of documents (``doc_id``, ``text`` and, where it is
needed, ``lang`` and ``source``). Nothing else in the library imports this package.
"""
