"""Preparing text corpora for language-model training.

Each module holds one operator on tables of documents (``doc_id``, ``text``,
...) or embeddings; ``jobs`` applies them to the tables of a data folder.
Nothing outside this subpackage imports it.
"""
