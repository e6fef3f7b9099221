"""Extract data models from report files into a catalog and analyse the catalog with Spark."""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
