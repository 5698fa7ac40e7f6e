"""Operators for preparing large text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies them to
the ``documents``, ``benchmark`` and ``labels`` tables under a data folder.
"""
