"""Profile web sessions and train, tune and evaluate purchase classifiers on Spark."""

import sys

from pyspark import cloudpickle

from propensity.layout import Layout
from propensity.schema import SESSIONS

__all__ = ["SESSIONS", "Layout"]

# Pickle task functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
