"""Operators that prepare training text for language models.

Functions that run inside tasks travel to the executors by value, so that the package needs to
be installed on the machine that starts a job only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
