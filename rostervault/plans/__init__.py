"""Batch jobs for the group-log warehouse.

Each package implements its logic as functions over DataFrames and tables. Its ``queries`` module
runs that logic on a data directory, and its ``sql`` module defines the equivalent DuckDB queries.
"""
