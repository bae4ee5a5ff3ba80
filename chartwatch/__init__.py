"""Control-chart pattern recognition on Spark: prepare series, train a classifier, serve it."""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
