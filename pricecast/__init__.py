"""Price time-series features, forecasts and message ingestion on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers that run inside tasks are serialized with them, and this
# package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
