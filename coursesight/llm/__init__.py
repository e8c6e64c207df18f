"""Preparing text corpora for language-model training.

Operators take and return DataFrames; ``queries`` applies them to the tables of
a data folder.  Python code runs only inside tasks, on Arrow batches.
"""
