"""Data quality checks for source files, loan records, and the cleaned and gold outputs."""
