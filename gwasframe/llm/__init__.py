"""Operators that prepare text and vectors for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so that a job also
# runs where the package is installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
