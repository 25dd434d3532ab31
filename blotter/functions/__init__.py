"""Column expressions. Invalid values produce null instead of raising an error."""
