"""Operators that prepare text corpora for training language models.

Each module holds one operator: a general function on DataFrames, and a thin job taking
``(spark, folder)`` that applies it to the corpus tables in that folder. Nothing else in the
library imports this subpackage.
"""
