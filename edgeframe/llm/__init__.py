"""Prepare text corpora for language-model training.

Nothing else in edgeframe depends on this package. In addition to edgeframe's core dependencies,
executors need ``xxhash`` for SimHash and ``tokenizers`` for packing and the token store.
"""
