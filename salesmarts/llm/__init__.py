"""Operators that turn a raw text corpus into language-model training data.

Every operator works on Spark DataFrames of documents (``doc_id``, ``text``
and any further columns) or web pages, and states in its docstring what it
does with NULLs, empty texts and ties. Documents are identified by ``doc_id``:
rows that repeat one count as the same document and stay or go together.
"""
