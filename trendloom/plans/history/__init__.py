"""Full-history base tables used by downstream reports."""
