"""Operators that turn a document corpus into LLM training data.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- null text is treated as empty, and texts are never truncated;
- each input row produces one output row, including duplicates and rows with a null ``doc_id``;
- an empty corpus produces an empty result with the normal output schema;
- extra columns are ignored regardless of name. Operators that return documents pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
