"""Operators for preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and further columns); ``jobs`` applies them to whole stored tables.
"""
