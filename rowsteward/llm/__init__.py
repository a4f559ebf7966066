"""Operators that prepare a text corpus for training language models.

Each takes DataFrames and selects only the columns it needs, so extra input columns never cause name collisions.
``queries`` applies them to the tables in an input directory. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
