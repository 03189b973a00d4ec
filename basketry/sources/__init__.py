"""Reading input tables and writing and reading the CSV outputs."""
