"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``reports`` applies them to the
tables of a corpus folder. Nothing else in the library imports this package.
"""
