"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of parquet tables.  Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Code that runs inside tasks travels with them, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
