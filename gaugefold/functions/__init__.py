"""Column expressions for timestamp and calendar arithmetic, measures and numeric checks."""
