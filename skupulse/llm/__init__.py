"""Operators for preparing text corpora for language-model training.

Each module holds one operator: functions from DataFrames to DataFrames,
and a job that applies it to the ``documents`` or ``conversations`` table
of a folder. Nothing else in the library imports this package.
"""
