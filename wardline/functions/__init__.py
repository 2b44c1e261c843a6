"""Column expressions: list-cell cleaning and the numeric helpers models use."""
