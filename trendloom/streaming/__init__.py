"""Structured Streaming jobs that read the logs' landing directories.

Each job processes the data added since its last run with the same ``warehouse``, persists the
result and returns the output table. None uses a watermark, because rows may arrive days late and
must still be counted; state is therefore kept on disk, in RocksDB or in stored tables.
"""
