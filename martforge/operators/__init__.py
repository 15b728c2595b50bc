"""DataFrame operators: mart transformations and skew-resistant building blocks."""
