"""Predefined queries over an exported archive. Each takes `(spark, archive)` and returns a DataFrame.

`archive` is a folder of tables (see `sources.archive`) and is treated as read-only: a query that runs
a job uses its own store in the shared scratch folder, and returns the results from that store.

Where a result can be expressed in plain SQL, a `*_SQL` constant next to the query holds the DuckDB equivalent.
It serves as an independent reference implementation, and the tests compare the two.
"""
