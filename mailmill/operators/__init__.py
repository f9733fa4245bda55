"""DataFrame transformations. They never modify stored tables; the jobs in `plans` do that."""
