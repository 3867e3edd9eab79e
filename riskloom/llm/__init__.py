"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, operators handle edge cases as follows:

* Null text is treated as empty, and long texts are never truncated.
* Every input row is processed, including duplicates and rows with a null id.
* Extra columns are never read, regardless of their names. Reports omit them, and operators that
  return documents pass them through unchanged.
* Empty input produces an empty result with the usual schema.

Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
