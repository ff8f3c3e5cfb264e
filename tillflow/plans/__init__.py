"""Predefined queries. Each takes a SparkSession and a dataset folder and returns a DataFrame.

They run the operators and jobs on the six tables of `sources.dataset` with the default settings.
Queries that write output use a scratch lake and return the data read back from it. The `*_sql`
modules define equivalent DuckDB SQL, which the tests use to compute the expected results.
"""
