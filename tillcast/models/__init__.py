"""The demand forecasting network and its baseline models.

This package is pickled by value and shipped with each task, so executors need NumPy, pandas
and PyArrow, but do not need tillcast installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
