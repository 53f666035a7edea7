"""Ingest, store and analyse the journals and CPU counters of a Linux fleet with PySpark.

``functions``   column expressions
``operators``   skew-resistant DataFrame transformations
``sources``     readers and tables
``plans``       batch jobs and reports
``streaming``   the ingest pipeline and live monitors
"""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the executor-side NumPy helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
