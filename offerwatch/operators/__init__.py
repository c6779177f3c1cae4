"""Campaign operators: pure functions from feed DataFrames to a result DataFrame.

Operators run no actions and cache nothing; the caller decides where results go.
"""
