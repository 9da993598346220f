"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames; ``jobs`` has a runnable
``(spark, data_dir)`` function for each of them.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so Python workers
# need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
