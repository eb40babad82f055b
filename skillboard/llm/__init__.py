"""Operators that turn web pages, documents and conversations into training data.

Document operators require the columns `doc_id` (an integer) and `text`, and follow these rules:

- Null text is treated as an empty string, and text is processed in full regardless of length.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Operators that return their input rows pass them through,
  unless a result column overwrites an input column of the same name.

Each operator documents how it handles null IDs, duplicate rows and ties.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
