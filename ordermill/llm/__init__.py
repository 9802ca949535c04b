"""Operators that prepare text corpora for training language models.

Each operator is a ``DataFrame -> DataFrame`` function over documents (an id and a text
column); ``queries`` applies them to the tables of a data folder.
"""
