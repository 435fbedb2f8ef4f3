"""Column expressions: the row-level rules and formulas that operators and jobs share."""
