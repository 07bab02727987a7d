"""Operators that prepare text corpora for training language models.

Each module holds one operator and the jobs that apply it to a folder of
``documents``, ``labels``, ``benchmark`` and ``conversations`` tables.  Nothing
else in the library imports this package.
"""
