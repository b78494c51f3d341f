"""Prepare text corpora for language model training: filtering, deduplication, scoring and packing.

Spark partitions and shuffles the data; within a task, NumPy and Arrow process one bounded chunk at a time.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
