"""DataFrame transformations designed for large and skewed datasets."""
