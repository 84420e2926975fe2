"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Its operators read only the columns they require, so
extra columns never collide with their intermediate columns. Operators that filter rows preserve all input columns.
"""
