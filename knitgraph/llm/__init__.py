"""Operators and jobs that turn a web corpus into language-model training data.

Each module holds one operator with its own general interface; ``corpus_queries`` holds
the thin jobs that run them over a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, so that the package
# needs to be installed on the submitting machine only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
