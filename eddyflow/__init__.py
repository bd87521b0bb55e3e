"""eddyflow: stream analytics on Spark.

Ordered event feeds (sensor lines, device topic records, text files, region
lists, population reports, people and country feeds) are parsed into typed
tables and analysed with per-key running aggregates, time, session and count
windows, windowed joins, keyed state and feedback loops.  Every operator is a
plain ``DataFrame -> DataFrame`` function built from Spark's own operators, so
one definition serves batch DataFrames and, where Spark allows it, Structured
Streaming.

Subpackages
-----------
functions  column expressions: line cutting, trimming, number parsing, formats
sources    table, text-file, line-stream and topic readers
operators  the batch/stream operators (ingest, lists, words, running
           aggregates, windows, event time, counting, joins, iteration,
           user-function operators)
streaming  stateful processors, idempotent sinks and restartable stream jobs
plans      the ready-made jobs over the feed tables
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Functions of this package that run inside Python workers (user-function
    # operators, stateful processors) are shipped by value, so executors need
    # no installed copy of the package.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
