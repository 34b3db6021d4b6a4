"""Aislewise: forecasting, retention, experiment and workforce analytics for retail and delivery."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy, pandas and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
