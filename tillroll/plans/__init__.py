"""Predefined queries and jobs over a data folder.

Each takes a SparkSession and the folder of input tables, and returns a DataFrame. Those with an
``output_dir`` parameter also write tables there, defaulting to a new folder under
``spark.checkpoint.dir``. Each ``<module>_sql`` holds the equivalent DuckDB queries, which the tests
use as a reference.
"""
