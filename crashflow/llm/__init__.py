"""Operators that prepare large text collections for training language models.

Each module holds one operator with its own interface over DataFrames;
``queries`` applies them to the tables of one folder. Nothing outside this
subpackage imports it.
"""
