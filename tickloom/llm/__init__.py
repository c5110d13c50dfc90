"""Operators that prepare a text corpus for training a language model.

Each module defines one operator, a function from DataFrames to a DataFrame; ``queries`` applies them
to the stored tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
