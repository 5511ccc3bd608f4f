"""Column-level functions: cleaning, text matching and vector arithmetic."""
