"""Preparing training data for language models: one module per operation.

Every operator takes DataFrames and returns a DataFrame. ``jobs`` applies each
one to the tables of a folder. Nothing else in the library imports this package.
"""
