"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and column names, works in Spark tasks over
Arrow batches, and can be used alone. ``queries`` holds one ready job per
operator over a folder of tables.
"""
