"""Ball-by-ball cricket analytics on Apache Spark.

``sources`` reads and writes data, ``operators`` and ``models`` provide DataFrame transformations,
``plans`` and ``streaming`` compose them into batch and streaming jobs, and ``queries`` runs each of
those against a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
