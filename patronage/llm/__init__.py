"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries``
binds the operators to a dataset folder with production parameters.
"""
