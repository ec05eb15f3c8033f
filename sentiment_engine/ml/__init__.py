"""Neural classifiers trained and scored inside Spark tasks.

Task code defined in this package is pickled by value, so Python workers run
it even where the package is not installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__.rsplit(".", 1)[0]])
