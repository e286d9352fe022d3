"""Data quality checks for sample completeness and validity, and for stored cell correctness."""
