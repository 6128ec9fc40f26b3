"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames;
:mod:`ledgerline.llm.queries` applies each of them to its table.  Nothing in the
rest of the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel by value, so workers need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
