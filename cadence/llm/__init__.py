"""Operators for preparing language-model training data on Spark.

Each module holds one operator with a general interface over DataFrames,
followed by the job that applies it to the standard tables.
"""
