"""Operators that prepare a text corpus for training language models.

All operators follow the same conventions. Documents are rows with a ``text`` column and, where an
identifier is needed, an integer ``doc_id``. Null text is treated as empty, texts are never truncated,
and empty input produces empty output. Operators that add columns preserve every row and all other
columns; a new column overwrites an existing one of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
