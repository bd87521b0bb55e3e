"""Ready-made jobs over the feed tables.

Each ``*_query`` function takes a SparkSession and the folder holding the
feed tables (``<folder>/<table>.parquet``) and returns the result DataFrame.
``run_*`` functions are the production jobs: they take input and output
paths (or a stream and a checkpoint) and write their results.  Constants
ending in ``_SQL`` state what a query returns in DuckDB SQL, over the same
tables registered as views under their names; the tests compare the two.
"""
