"""The few loops that run in Python inside tasks, each on a group of bounded size.

They depend on NumPy and pandas only and are shipped with the task, so executors do not need
Windrow installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
