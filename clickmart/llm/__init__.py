"""Preparation of text corpora for training language models.

Each module holds one operator with its ``DataFrame -> DataFrame`` interface
and a ``*_from_tables(spark, root)`` job that applies it to a stored data set.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
