"""Entry points. Each takes a SparkSession and an input data directory, and returns a DataFrame.

Reports are read-only. Jobs also take an ``output_dir`` and return their main output as read back
from it; if it is omitted, they write to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``_sql`` module with equivalent DuckDB queries, written independently
of the Spark code. The tests compare the results of the two.
"""
