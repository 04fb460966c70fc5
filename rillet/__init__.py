"""rillet: stream and batch analytics written as plain Spark DataFrame functions.

Every operator takes DataFrames (and Columns) and returns a DataFrame, so it composes with
``df.transform`` and lets Catalyst plan the work.  Where Spark allows it, one function serves
both a batch and a streaming DataFrame.

Subpackages:

* ``rillet.functions``  column expressions (tokenizers, parsers, window keys, formatting)
* ``rillet.operators``  row, grouping, join, iteration and lookup operators
* ``rillet.sources``    readers and writers (files, JDBC, message queues, cell tables, custom sources)
* ``rillet.streaming``  event time, windowed aggregates, stateful operators and stream runners
* ``rillet.plans``      end-to-end jobs over named tables
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions and classes of this package that run inside Python workers (per-partition and
# per-group functions, lookups, the custom streaming source) are shipped by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
