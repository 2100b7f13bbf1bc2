"""Analyses and jobs exposed as `(spark, data_dir)` functions that return their main output table.

`data_dir` contains the standard tables (see `sources.tables`). A query that wraps a job runs it and
writes its output to scratch space. Where a result can be expressed in SQL, `sql/<name>.sql` provides
an independent DuckDB reference implementation, which the tests compare with the Spark result.
"""
