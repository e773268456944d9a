"""Basketball results on Spark: from crawled pages to backtested predictions."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
