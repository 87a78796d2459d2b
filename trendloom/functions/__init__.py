"""Column expressions for text, time, scores and digest formatting."""
