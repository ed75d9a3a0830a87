"""Preparation of text corpora for training language models, as Spark jobs over documents.

Nothing else in the library imports this subpackage.
"""
