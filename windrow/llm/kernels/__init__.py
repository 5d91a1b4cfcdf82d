"""The NumPy and Arrow code that runs inside tasks, on a bounded block of rows at a time.

It travels with each task, so executors need not have Windrow installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
