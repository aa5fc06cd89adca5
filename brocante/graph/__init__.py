"""Iterative algorithms over the graph of users, products and sellers."""

from pyspark import cloudpickle

import brocante

# Serialize this package's code with each task so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(brocante)
