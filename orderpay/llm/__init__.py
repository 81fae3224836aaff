"""Operators that prepare text and embeddings for training language models.

Each module holds one operator as plain functions over DataFrames;
``queries`` applies them to a folder of tables.  Nothing outside this
subpackage imports it.
"""
