"""Operators that prepare text corpora for training language models.

Each module holds one operator, DataFrame in and DataFrame out; ``queries``
applies each of them to a folder of tables. Nothing else in the library
imports this subpackage.
"""
