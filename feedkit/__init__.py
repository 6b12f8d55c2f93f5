"""feedkit: Spark jobs for cleaning retail data feeds and reporting on stock.

The library is a set of plain functions from DataFrames to DataFrames (or from
Columns to Columns) that compose with ``DataFrame.transform``:

* ``feedkit.sources``   read the typed tables, a caller's SQL query, landed text files
* ``feedkit.functions`` column expressions: exact squares, ratios, tiers, number parsing,
                        JSON member checks, record rendering
* ``feedkit.operators`` row-level steps: filters, skew-aware joins, dedup, record
                        validation, feed parsing, caller transforms
* ``feedkit.sinks``     text-line folders, append-only targets, batched delivery
* ``feedkit.plans``     the batch jobs built from those steps
* ``feedkit.streaming`` the same jobs as restartable Structured Streaming queries
* ``feedkit.queries``   every job as a function of (spark, tables_dir)
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside Spark tasks (the JSON check, caller transforms,
# batch senders) is shipped with the task, so executors need only PySpark and
# its Python dependencies, not this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
