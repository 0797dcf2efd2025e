"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames and the thin job that applies it
to the tables in a data folder.  Nothing outside this package imports it.
"""
