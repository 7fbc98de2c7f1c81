"""Monthly revenue forecasting for any number of sales series, on Apache Spark."""

import sys

from pyspark import cloudpickle

from panelcast.config import ForecastConfig

__all__ = ["ForecastConfig"]

# Pickle the few executor-side functions by value, so executors need NumPy and PyArrow but do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
