"""Predefined queries over a flat export of a lake. Each query is a function of ``(spark, sf_dir)``.

``sf_dir`` is the export directory described in ``sources.tables``. Queries for jobs that write data run
the real job against a scratch lake in the cluster's shared directory, so the export is never modified.

Where a result can be expressed in SQL, an independent DuckDB reference statement is defined next to
the query as ``<NAME>_SQL``, and the tests compare their results.
"""
