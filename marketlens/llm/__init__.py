"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface, and the ready-made
query over the ``documents`` or ``embeddings`` table that applies it.
"""
