"""DataFrame transformations. Each one processes all dates present in its input."""
