"""Operators that prepare web text for training language models.

Each module holds one operator: a general function over DataFrames, and a thin
query of ``(spark, folder)`` that applies it to a whole table of the folder.
"""
