"""Motor-racing timing analytics on Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` and
``models`` transform DataFrames, ``streaming`` updates tables during a live session, and ``plans``
composes these into jobs and reports that run against a data directory.
"""

__version__ = "0.1.0"
