"""Batch jobs, grouped by subject area.

Each job takes a SparkSession and a source (a directory of tables or a ``Tables`` instance) and
returns a DataFrame. Where an equivalent SQL query exists, it is in the package's ``sql`` directory.
"""
