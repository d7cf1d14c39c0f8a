"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs`` holds
the same operators as jobs over a folder of tables. The task functions import
this package on the executors, so install it there or pass it with
``--py-files``.
"""
