"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that add columns preserve the
rest. An input column that conflicts with an output name (case-insensitively) is renamed to
``input_<name>``.
"""
