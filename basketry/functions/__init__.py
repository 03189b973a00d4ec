"""Column-level helpers shared by the operators: keyed draws, dates, arrays and keys."""
