"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function and a
job of the form ``(spark, base_dir)`` that applies it to a whole stored table.
"""
