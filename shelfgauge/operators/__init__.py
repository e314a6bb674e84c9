"""DataFrame transformations. None of them writes to the store."""
