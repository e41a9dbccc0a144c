"""What the shop does with its tables; functions travel to the executors with the tasks that call them."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
