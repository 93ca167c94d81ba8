"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and a job ``(spark, data_dir) -> DataFrame``
that applies it to a whole landed table. Nothing else in the library imports this package.
"""
