"""DataFrame transformations. Operators take column names as parameters, never file paths."""
