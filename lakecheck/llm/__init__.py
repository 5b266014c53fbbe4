"""Operators that prepare text collections for language-model training.

Each module holds one operator. An operator takes and returns DataFrames; the functions that take
``(spark, base_dir)`` apply it to the tables ``documents``, ``pages``, ``labels`` and ``benchmark``
of a folder. Nothing outside this package imports it.
"""
