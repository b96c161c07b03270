"""Email-campaign analytics on Spark: demo data, publishing, reports, streams and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize this package's code with each task, so executors only need third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
