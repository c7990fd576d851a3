"""Steps from typed observations to fitted and ranked models.

Python workers get this code by value, so the package has to be importable on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
