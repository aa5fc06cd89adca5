"""Models trained on the event history."""

from pyspark import cloudpickle

import brocante

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(brocante)
