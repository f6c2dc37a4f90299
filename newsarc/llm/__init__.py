"""Operators that prepare text corpora for training language models.

The per-batch Python helpers of this package travel to the executors inside the tasks
that use them, so the package need not be installed on the workers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
