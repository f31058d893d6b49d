"""Operators that prepare text corpora for training language models.

Every operator is a plain function on DataFrames or columns; nothing in the rest of the package imports this one.
Null texts count as empty texts throughout, and columns that an operator does not name are ignored.
"""
