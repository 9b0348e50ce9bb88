"""Operators that prepare a text corpus for training language models.

Documents are read from the ``doc_id`` (integer) and ``text`` columns. Unless documented otherwise,
null text is treated as empty, text is never truncated, empty input produces empty output, and
all other columns are ignored regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
