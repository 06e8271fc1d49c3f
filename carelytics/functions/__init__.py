"""Column expressions and time cutoffs shared by the analyses."""
