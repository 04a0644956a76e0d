"""Collect, store, validate and analyse weather observations with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the Arrow helpers are serialized with each task. Executors then need numpy,
# pandas and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
