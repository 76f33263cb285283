"""Data pipelines, organised by business domain.

Each domain has ``schema`` for its tables, ``jobs`` for entry points that take a SparkSession and a
data folder, and ``expected_sql`` for DuckDB queries that produce the same results. Its other
modules contain DataFrame transformations.
"""
