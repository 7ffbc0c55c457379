"""Movie-catalog, text and service-log analytics on Apache Spark.

``functions``  column expressions: casting rules, tokenisers, and CSV, JSON and HTTP parsing
``operators``  general-purpose DataFrame operators that handle key skew
``sources``    readers, writers and the table store used by restartable jobs
``plans``      batch reports and jobs, one package per domain
``streaming``  streaming jobs that update tables incrementally
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
