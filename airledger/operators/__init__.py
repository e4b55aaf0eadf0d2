"""DataFrame transformations with no dependency on the store."""
