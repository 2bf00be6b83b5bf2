"""Model fitting and other iterative algorithms.

Unlike operators, these may trigger Spark jobs when called. Only coefficients and metrics are
collected to the Spark driver.
"""
