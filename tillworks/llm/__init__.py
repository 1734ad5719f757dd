"""Clean, deduplicate, score and pack a text corpus for language model training.

Operators accept either a DataFrame with ``doc_id`` and ``text`` columns or a single text
column. ``queries`` runs each operator on the ``documents`` table in a data directory.
"""
