"""Operators that turn raw text collections into training data.

The Python functions of this package travel to the executors with each job, so
the workers need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
