"""Models that forecast October, November and December traffic from a station's first nine months."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy and pyarrow installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
