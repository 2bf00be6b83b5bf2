"""Text preprocessing for language-model training: filtering, deduplication, mixing and encoding.

Spark partitions, joins and shuffles the corpus; within each task, numpy processes Arrow batches of
bounded size. ``queries`` applies each operator to the tables in a data directory. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task code with each job, so executors need only the dependencies and not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
