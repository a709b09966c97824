"""Client due diligence and anti-money-laundering risk scoring on Apache Spark."""

import sys

from pyspark import cloudpickle

from riskloom.settings import Settings

# Pickle by value so that functions run in Python workers are serialized with their tasks. Executors
# then need only NumPy, pandas and Arrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Settings"]
