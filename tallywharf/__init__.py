"""Common warehouse jobs on Apache Spark: file loads, change data capture, masking, audits and spatial joins."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in Python workers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
