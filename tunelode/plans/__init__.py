"""End-to-end jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write files also take an ``output_dir``. If a job can be expressed in SQL, the equivalent
DuckDB query follows it as a constant, and the tests compare the two results.
"""
