"""Operators for preparing large text corpora for language-model training.

Each module holds one operator over tables of documents, conversations or
embeddings.  Nothing else in the library imports this package.
"""
