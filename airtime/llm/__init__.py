"""Operators that prepare text, page and vector tables for training language models.

Each module holds one operator with its own interface and one query
``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.

The Python that runs in tasks is sent along with them, so executors need the third-party
libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
