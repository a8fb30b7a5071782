"""Ingest, model, validate and query daily market data on Spark."""

import logging
import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())

# Pickle by value the few functions that run in Python workers, so the package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
