"""DataFrame transformations: parsers and skew-resistant building blocks."""
