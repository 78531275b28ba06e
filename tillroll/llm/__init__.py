"""Operators that prepare text for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and texts are never truncated;
- reports have one row per input row, so duplicate rows are reported once per occurrence;
- a null ``doc_id`` sorts last, and IDs need not be unique;
- extra columns are ignored by reports and passed through by filters, regardless of their names;
- an empty corpus produces an empty result.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
