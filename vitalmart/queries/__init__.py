"""Predefined reports and jobs that run on a directory of input tables.

Each takes a SparkSession and the input directory and returns a DataFrame. Jobs that write tables
also accept an ``output_dir``, defaulting to a scratch directory kept for the application's lifetime.

Where a result can be expressed in plain SQL, a DuckDB reference query is defined next to the
function. It favors clarity over scalability, and the tests verify the function against it.
"""
