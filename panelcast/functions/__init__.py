"""Column expressions: exact sums, calendar encodings, labels and forecast metrics."""
