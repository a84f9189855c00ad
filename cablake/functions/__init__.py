"""Column-level building blocks: parsing, labels and rounding."""
