"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries never modify the input directory. Any output is written to a new directory in the session's
workspace. The ``*_sql`` modules define equivalent DuckDB queries, and the tests compare the results
of the two.
"""
