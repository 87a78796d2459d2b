"""Maintenance jobs that keep stored tables in sync with the logs."""
