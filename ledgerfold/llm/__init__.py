"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with ``doc_id`` (an integer) and ``text``. Unless documented otherwise:

- It returns one row per input row, with its result columns added. Result columns overwrite input columns of the
  same name, and all other columns pass through.
- Null text is treated as empty. Texts are never truncated.
- Rows with the same ``doc_id`` are one document and never count as duplicates of each other. Identical rows get
  identical results.
- Rows with a null ``doc_id`` are scored as usual but excluded from cross-document comparisons.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the functions with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
