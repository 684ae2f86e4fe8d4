"""Column expressions used across the jobs. Every function returns a Column."""
