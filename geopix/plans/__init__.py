"""Ready-to-run jobs: each takes (spark, tables_dir) and returns a DataFrame.

A job reads the named tables from ``tables_dir``, fills in the documented
default parameters and calls the operators.  Jobs that write (stored
tables, exports, streams) write under a fresh folder inside the session's
``spark.checkpoint.dir``.  Next to each job is the DuckDB SQL that states the
same result over the same tables, used by the tests as an independent check.
"""
