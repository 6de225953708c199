"""Preparing text for training language models: one module per operation.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies
each one to the tables of a folder.
"""
