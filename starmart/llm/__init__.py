"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; :mod:`starmart.llm.queries` applies them
to a folder of corpus tables (``documents``, ``embeddings``, ``benchmark``, ``labels``).
"""
