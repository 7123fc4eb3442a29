"""Preparing text and embeddings for language-model training, at the scale of the corpus.

Nothing outside this subpackage imports it. Each operator takes and returns DataFrames;
``queries`` applies them to the tables of a folder.
"""
