"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own parameters; ``jobs`` applies them
to stored tables.  Nothing outside this package imports it.
"""
