"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library imports this package. ``kernels`` contains the array routines that run
inside tasks; the other modules define the Spark jobs that call them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
