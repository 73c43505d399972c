"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames. Texts are processed
whole; a missing text counts as empty. Internal columns start with two
underscores, and a column that an operator adds replaces an input column of the
same name.
"""
