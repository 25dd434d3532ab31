"""Batch jobs. Each takes a SparkSession and a data location and returns a DataFrame.

Each ``<topic>_sql`` module holds the DuckDB reference queries used to test ``<topic>``.
"""
