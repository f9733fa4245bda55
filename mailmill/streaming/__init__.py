"""Structured Streaming jobs. Each starts and returns a query, and never drops late data.

By default a query processes the available data and stops; if `every` sets a trigger interval, such
as "1 minute", it keeps running. The checkpoint is stored inside the target table's directory, so it
cannot be paired with the wrong table.
"""
