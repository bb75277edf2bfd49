"""Next-day price forecasts from market data, macro series and news, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy and Arrow but do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
