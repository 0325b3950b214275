"""Fitting and validation of the response model and its variants.

Spark handles all work that scales with data volume: it aggregates facts into cells, then cells into
a few small matrices per segment. Only those matrices are passed to NumPy, on the executors. Table
schemas are described in :mod:`spendcurve.operators`.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
