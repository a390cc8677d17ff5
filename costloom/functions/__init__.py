"""Column expressions and date utilities shared by the operators."""
