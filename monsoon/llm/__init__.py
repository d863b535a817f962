"""Operators that prepare text for training language models.

Each module is one operator: a function of DataFrames with its own parameters, and a ``run_*``
job that applies it to the landed ``documents``, ``pages`` or ``embeddings`` table.
"""
