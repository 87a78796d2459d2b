"""Validate, publish and report on the output tables of past runs."""
