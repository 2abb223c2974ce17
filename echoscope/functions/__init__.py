"""Column functions: time parsing, the closed-form scores, and distributed row positions."""
