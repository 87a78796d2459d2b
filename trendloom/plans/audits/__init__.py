"""Data quality checks on the sources, to run before relying on a trend table."""
