"""Column expressions for numbers, timestamps and text formatting."""
