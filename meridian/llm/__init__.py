"""Operators for preparing language-model training data on Spark.

One module per operator; each has a general function over DataFrames and a
``run_*`` job that applies it to the tables of a folder.  Nothing else in the
library imports this package.
"""
