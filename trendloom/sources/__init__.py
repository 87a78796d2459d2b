"""Read source tables and persist results, state and messages."""
