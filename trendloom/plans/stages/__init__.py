"""Each stage of the trend pipeline as a standalone query over the full source tables.

Use these to inspect intermediate results when debugging a phrase's metrics.
"""
