"""Operators that prepare text corpora for training language models.

Functions that run on executors are pickled by value, so the package does not need to be installed
there. They must therefore not depend on any ``feedmill`` code outside this subpackage.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
