"""Operators that turn raw web text into training data for language models.

Each module holds one operator with a general interface (DataFrame in, DataFrame
out) and the query that applies it to the stored tables of a data folder.
"""
