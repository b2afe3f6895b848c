"""Operators that prepare text collections for training language models.

Each module holds one operator with a general interface on DataFrames;
``jobs`` binds them to the input tables.  Executors import this package, so on
a cluster ship it with ``--py-files`` or install it on every node.
"""
