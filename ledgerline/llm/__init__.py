"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its general interface and, at its end, the job
that applies it to the ``documents`` or ``embeddings`` table of a folder. Nothing
outside this package imports it.
"""
