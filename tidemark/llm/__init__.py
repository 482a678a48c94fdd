"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; ``queries`` applies them to a
``documents`` table. The code that runs inside Python tasks is shipped to the executors
by value, so they need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
