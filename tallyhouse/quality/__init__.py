"""Data quality checks for the raw tables, which declare no constraints of their own."""
