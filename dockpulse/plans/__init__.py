"""Jobs, organized by domain.

Each domain's modules transform DataFrames or write to a given location. ``queries`` runs them against a directory of
tables, and ``sql`` contains independent DuckDB reference queries that the tests compare results against.
"""
