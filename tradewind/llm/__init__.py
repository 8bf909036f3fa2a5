"""Operators for preparing large text corpora as language-model training data.

Each module holds one operator with its own interface over DataFrames, and a
query of ``(spark, root)`` that applies it to the landed tables.

Functions that run inside Spark tasks are shipped by value, so executors need
no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
