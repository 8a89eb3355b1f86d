"""Column-level building blocks: casts, checksums, check rows, dates."""
