"""Operators that prepare text documents for language-model training.

Every operator takes a DataFrame of documents and the names of its id and text
columns, reads only these two, and returns its own columns, so other columns of
the input can carry any name.  A null text counts as an empty one.
"""
