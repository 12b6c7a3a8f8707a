"""Preparing text, pages and vectors for training language models.

Each module holds one operator that takes and returns DataFrames; `queries`
applies the operators to whole tables read from a folder.
"""
