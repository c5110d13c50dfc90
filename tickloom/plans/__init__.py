"""Batch analyses of historical data.

Each analysis is a function from DataFrames to a DataFrame, with a corresponding ``@job`` that runs
it on the tables in a data directory.
"""
