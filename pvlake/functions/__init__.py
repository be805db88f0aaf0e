"""Column expressions shared by the operators (time conversions, JSON contract checks)."""
