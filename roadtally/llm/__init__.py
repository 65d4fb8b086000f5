"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. ``queries`` applies each operator to the corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
