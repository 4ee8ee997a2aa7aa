"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with a `doc_id` and a `text` column. Unless its docstring says otherwise:

- Every row is a document, even if its id is null or not unique. A repeated row counts as a duplicate.
- Null text is treated as empty, and texts are never truncated.
- Other columns are passed through. An output column replaces an input column of the same name.
- An empty input produces an empty result with the usual schema.
- Results do not depend on partitioning or row order.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only numpy, pyarrow and regex.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
