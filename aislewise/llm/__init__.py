"""Operators that prepare text for training language models.

Each operator takes and returns DataFrames; ``jobs`` applies them to the tables in a corpus directory.
The rest of the library does not depend on this package.
"""
