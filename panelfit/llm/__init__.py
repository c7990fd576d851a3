"""Operators that prepare text for language-model training, as Spark jobs.

Python workers get these functions by value, so the package only has to be
importable on the driver.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
