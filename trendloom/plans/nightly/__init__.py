"""The nightly trend job: build, validate, write and report."""
